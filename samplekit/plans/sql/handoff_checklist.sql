-- The lines of each wave that raise each privacy concern.
WITH concerns(item, blocking) AS (
    VALUES ('restricted', true), ('no_account', true), ('minor', true), ('nik_changed', true),
           ('inactive', false), ('no_valid_nik', false), ('sent_before', false)
), findings AS (
    SELECT wave, msisdn, issue AS item FROM sample_eligibility_recheck
    UNION
    SELECT wave, msisdn, 'sent_before' FROM stored_sample sent
    WHERE EXISTS (SELECT 1 FROM stored_sample earlier
                  WHERE earlier.nik = sent.nik AND earlier.wave < sent.wave)
), waves AS (
    SELECT wave, count(DISTINCT msisdn) AS n_lines FROM stored_sample GROUP BY wave
), items AS (
    SELECT wave, item, blocking, n_lines,
           (SELECT count(*) FROM findings found
            WHERE found.wave = waves.wave AND found.item = concerns.item) AS n_affected
    FROM waves, concerns
)
SELECT *, NOT bool_or(blocking AND n_affected > 0) OVER (PARTITION BY wave) AS wave_cleared
FROM items
