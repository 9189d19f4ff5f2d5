-- The identity table once all rows have arrived.
SELECT msisdn, min(nik) AS nik, brand, min(dt_id) AS first_seen, max(dt_id) AS last_seen
FROM valid_registrations
WHERE dt_id >= DATE '2026-03-01'
GROUP BY msisdn, brand
