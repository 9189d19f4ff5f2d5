-- Each recently registered line with its smallest valid id.
SELECT msisdn, min(nik) AS nik, brand
FROM valid_registrations
WHERE dt_id >= DATE '2026-03-01'
GROUP BY msisdn, brand
