-- National ids on more than one line.
SELECT i.nik, count(*) AS n_lines, count(DISTINCT i.brand) AS n_brands, min(msisdn) AS first_msisdn,
       count(DISTINCT p.province) AS n_provinces, count(stratum_key) AS n_in_frame,
       count(*) > 10 AS bulk
FROM valid_identities i
LEFT JOIN base_profile p USING (msisdn)
LEFT JOIN sampling_frame USING (msisdn)
GROUP BY i.nik
HAVING count(*) > 1
