-- Exact distinct lines and people in each day's trailing 30 days.
WITH seen AS (
    SELECT unnest([brand, 'all']) AS brand, dt_id, msisdn, nik FROM valid_registrations
), days AS (
    SELECT DISTINCT brand, dt_id FROM seen
)
SELECT days.brand, days.dt_id, count(*) AS n_rows, count(DISTINCT msisdn) AS n_lines,
       count(DISTINCT nik) AS n_people
FROM days JOIN seen ON seen.brand = days.brand AND seen.dt_id BETWEEN days.dt_id - 29 AND days.dt_id
GROUP BY ALL
