-- Each value about a person that the pilot agreement's files disclose.
WITH approved (field_name, provider_name, legal_basis) AS (
    VALUES ('nik', 'NATIONAL_ID', 'consent'), ('hash_msisdn', 'LINE_REF', 'consent'),
           ('kabupaten', 'DISTRICT', 'legitimate_interest'),
           ('age_bin', 'AGE_GROUP', 'legitimate_interest')
), disclosed AS (
    FROM (SELECT *, nik AS person FROM provider_file_delivery)
    UNPIVOT (shared_value FOR field_name IN (nik, hash_msisdn, kabupaten, age_bin))
)
SELECT person AS nik, field_name, shared_value, provider_name, legal_basis,
       min(wave) AS first_wave, max(wave) AS last_wave, count(*) AS n_rows
FROM disclosed JOIN approved USING (field_name)
GROUP BY ALL
