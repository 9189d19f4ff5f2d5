-- Sampled lines with their features and income.
SELECT DISTINCT ON (msisdn) msisdn, nik, f.* EXCLUDE (msisdn), annual_income,
       if(nik[-1] IN ('0', '5'), 'test', 'train') AS split_name
FROM stored_sample JOIN income_labels USING (nik) JOIN subscriber_features f USING (msisdn)
WHERE tax_year = 2025
ORDER BY nik
