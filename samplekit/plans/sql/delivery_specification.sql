-- The shape of each readable field of each wave's delivery.
WITH fields AS (
    FROM provider_file_delivery
    UNPIVOT INCLUDE NULLS (value FOR field_name IN (COLUMNS(* EXCLUDE (wave, hash_msisdn))))
)
SELECT wave, field_name, count(*) AS n_rows, count(*) - count(value) AS n_null,
       count(DISTINCT value) AS n_values, max(length(value))::INT AS max_length,
       coalesce(bool_or(regexp_matches(value, '[",\r\n]')), false) AS needs_quoting,
       CASE field_name
           WHEN 'nik' THEN 'national id in clear, the key on which the provider matches'
           WHEN 'kabupaten' THEN 'district, for information'
           WHEN 'province' THEN 'province, a stratum'
           WHEN 'user_persona' THEN 'behavioural segment, a stratum'
           WHEN 'age_bin' THEN 'age group, a stratum'
           WHEN 'neighborhood_tier' THEN 'neighbourhood tier, for information'
           WHEN 'neighborhood_tier_grouped' THEN 'neighbourhood tier group, a stratum'
           WHEN 'ses_category' THEN 'socioeconomic class, a stratum'
       END AS definition,
       field_name = 'nik' AS matching_key
FROM fields
GROUP BY ALL
