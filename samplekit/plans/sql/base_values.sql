-- The base profile with one row per line and demographic column.
SELECT msisdn,
       unnest(['province', 'user_persona', 'age_bin', 'neighborhood_tier_grouped', 'ses_category'])
           AS dimension,
       unnest([province, user_persona, age_bin, neighborhood_tier_grouped, ses_category]) AS value
FROM base_profile
