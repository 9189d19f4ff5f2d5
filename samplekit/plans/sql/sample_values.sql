-- The stored sample with one row per row and categorical column.
SELECT wave, msisdn, nik, brand,
       unnest(['brand', 'province', 'user_persona', 'age_bin', 'neighborhood_tier',
               'neighborhood_tier_grouped', 'ses_category']) AS dimension,
       unnest([brand, province, user_persona, age_bin, neighborhood_tier,
               neighborhood_tier_grouped, ses_category]) AS value
FROM stored_sample
