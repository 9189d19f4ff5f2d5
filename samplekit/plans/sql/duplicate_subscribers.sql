-- Numbers and national ids that occur in more than one sample row.
WITH ids AS (
    SELECT 'msisdn' AS id_kind, msisdn AS id_value, nik AS partner, wave, s FROM stored_sample s
    UNION ALL
    SELECT 'nik', nik, msisdn, wave, s FROM stored_sample s
)
SELECT id_kind, id_value, count(*) AS n_rows, count(DISTINCT s) AS n_distinct_rows,
       count(DISTINCT wave) AS n_waves, min(wave) AS first_wave,
       count(DISTINCT partner) AS n_partners,
       max(in_wave) > 1 AS within_wave
FROM (SELECT *, count(*) OVER (PARTITION BY id_kind, id_value, wave) AS in_wave FROM ids)
WHERE id_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
