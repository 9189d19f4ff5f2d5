-- The status and typed fields of each line of the provider's files.
WITH parts AS (
    SELECT line_id, file_name,
           [trim(part, ' ') FOR part IN string_split(regexp_replace(raw_line, '\r$', ''), '|')] AS f
    FROM provider_lines
)
SELECT line_id, file_name,
       CASE WHEN len(f) <> 5 THEN 'bad_field_count'
            WHEN NOT regexp_full_match(f[1], '[0-9a-fA-F]{64}') THEN 'bad_hash'
            WHEN NOT regexp_full_match(f[2], '[0-9]{16}') THEN 'bad_nik'
            WHEN NOT regexp_full_match(f[3], '[0-9]{4}') THEN 'bad_year'
            WHEN f[4] <> '' AND NOT regexp_full_match(f[4], '[0-9]{1,15}') THEN 'bad_income'
            ELSE 'ok'
       END AS status,
       if(status = 'ok', lower(f[1]), NULL) AS hash_msisdn, if(status = 'ok', f[2], NULL) AS nik,
       if(status = 'ok', f[3], NULL)::INT AS tax_year,
       if(status = 'ok', nullif(f[4], ''), NULL)::BIGINT AS annual_income
FROM parts
WHERE f[1] <> 'hash_msisdn' AND f <> ['']
