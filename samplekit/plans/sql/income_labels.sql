-- Each person's and year's latest answer, where it gives an income.
SELECT nik, tax_year, annual_income, received_ts,
       count(DISTINCT return_id) OVER (PARTITION BY nik, tax_year) AS n_versions
FROM provider_returns
WHERE tax_year IS NOT NULL AND regexp_full_match(nik, '[0-9]{16}')
QUALIFY row_number() OVER (PARTITION BY nik, tax_year ORDER BY received_ts DESC, return_id DESC) = 1
    AND match_status = 'matched' AND annual_income > 0
