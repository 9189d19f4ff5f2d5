-- Each line's runs of observed days with one holder.
WITH days AS (
    SELECT msisdn, brand, dt_id, min(nik) AS nik FROM valid_registrations GROUP BY ALL
), changes AS (
    SELECT *, nik IS DISTINCT FROM lag(nik) OVER (PARTITION BY msisdn ORDER BY dt_id) AS is_new
    FROM days
), numbered AS (
    SELECT *, (sum(is_new::INT) OVER (PARTITION BY msisdn ORDER BY dt_id))::INT AS spell_no
    FROM changes
)
SELECT msisdn, spell_no, brand, nik, min(dt_id) AS valid_from, max(dt_id) AS last_seen,
       lead(min(dt_id)) OVER (PARTITION BY msisdn ORDER BY spell_no) AS valid_to, count(*) AS n_days
FROM numbered
GROUP BY msisdn, spell_no, brand, nik
