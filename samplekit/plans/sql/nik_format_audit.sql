-- Rows per source, day and first fault of the national id.
WITH checked AS (
    SELECT *,
           CASE WHEN coalesce(nik, '') = '' THEN 'missing'
                WHEN length(nik) <> 16 THEN 'bad_length'
                WHEN regexp_matches(nik, '[^0-9]') THEN 'not_digits'
                WHEN nik[7:8] NOT BETWEEN '01' AND '31' AND nik[7:8] NOT BETWEEN '41' AND '71'
                     THEN 'bad_day'
                WHEN nik[9:10] NOT BETWEEN '01' AND '12' THEN 'bad_month'
                ELSE 'valid'
           END AS verdict
    FROM identity_rows
)
SELECT source_table, dt_id, verdict, count(*) AS n_rows, count(DISTINCT msisdn) AS n_lines,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY source_table, dt_id) AS pct
FROM checked
GROUP BY source_table, dt_id, verdict
