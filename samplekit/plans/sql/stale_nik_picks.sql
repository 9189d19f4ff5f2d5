-- Lines whose smallest id is not their newest.
WITH seen AS (
    SELECT *, min(nik) OVER (PARTITION BY msisdn) AS picked_nik,
           first_value(nik) OVER (PARTITION BY msisdn ORDER BY dt_id DESC, nik) AS newest_nik
    FROM valid_registrations
    WHERE dt_id >= DATE '2026-03-01'
)
SELECT msisdn, brand, picked_nik, newest_nik,
       max(dt_id) FILTER (nik = picked_nik) AS picked_last_seen,
       min(dt_id) FILTER (nik = newest_nik) AS newest_first_seen, count(DISTINCT nik) AS n_niks
FROM seen
WHERE picked_nik <> newest_nik
GROUP BY ALL
