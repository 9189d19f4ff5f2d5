-- The records that remain once restricted lines, and people known only through them, are erased.
WITH barred AS (
    SELECT msisdn, sha256(msisdn || '||pilot-salt') AS digest
    FROM subscriber_accounts
    WHERE sharing_restricted
), orphans AS (
    SELECT nik FROM stored_sample WHERE nik IS NOT NULL
    EXCEPT SELECT nik FROM stored_sample ANTI JOIN barred USING (msisdn)
), parts AS (
    SELECT line_id,
           [trim(part, ' ') FOR part IN string_split(regexp_replace(raw_line, '\r$', ''), '|')] AS f
    FROM provider_lines
), remaining AS (
    SELECT 'stored_sample' AS source_table, msisdn AS record_id
    FROM stored_sample ANTI JOIN barred USING (msisdn)
    UNION ALL
    SELECT 'provider_returns', return_id::VARCHAR FROM provider_returns ANTI JOIN orphans USING (nik)
    UNION ALL
    SELECT 'provider_lines', line_id::VARCHAR
    FROM parts LEFT JOIN barred ON lower(f[1]) = digest LEFT JOIN orphans ON f[2] = nik
    WHERE f[1] = 'hash_msisdn' OR digest IS NULL AND nik IS NULL
)
SELECT *, count(*) AS n_rows FROM remaining GROUP BY ALL
