-- The twelve checks of each wave.
WITH tests AS (
    SELECT wave,
           unnest(['duplicate_ids', 'invalid_nik', 'excluded_persona', 'unknown_tier',
                   'missing_nik', 'missing_kabupaten', 'missing_province', 'missing_user_persona',
                   'missing_age_bin', 'missing_neighborhood_tier',
                   'missing_neighborhood_tier_grouped', 'missing_ses_category']) AS check_name,
           unnest([copy_no > 1, nik IS NOT NULL AND nik NOT IN (SELECT nik FROM well_formed_niks),
                   user_persona = 'Others',
                   neighborhood_tier
                       NOT IN ('Upper High', 'Lower High', 'Upper Med', 'Lower Med', 'Low')]
                  || [coalesce(regexp_full_match(field, ' *'), true)
                      FOR field IN [nik, kabupaten, province, user_persona, age_bin,
                                    neighborhood_tier, neighborhood_tier_grouped, ses_category]])
               AS is_bad
    FROM (SELECT *, row_number() OVER (PARTITION BY wave, msisdn) AS copy_no FROM stored_sample)
), checks AS (
    SELECT wave, check_name, count(*) AS n_rows, count(*) FILTER (is_bad) AS n_bad,
           CASE WHEN check_name = 'missing_kabupaten' THEN true
                WHEN check_name LIKE 'missing%' THEN 20 * n_bad < n_rows
                ELSE n_bad = 0
           END AS passed
    FROM tests
    GROUP BY wave, check_name
)
SELECT *, bool_and(passed) OVER (PARTITION BY wave) AS wave_passed FROM checks
