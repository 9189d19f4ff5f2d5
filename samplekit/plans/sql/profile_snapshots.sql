-- Every profile row with its lists reduced, its age binned and its tier filled from the lookup.
WITH located AS (
    SELECT *,
           (SELECT min(t.neighborhood_tier) FROM geohash_tier t
            WHERE t.geohash_6 = p.geohash[1:6]) AS lookup_tier
    FROM subscriber_profile p
), picked AS (
    SELECT msisdn, partition_month, kabupaten[1] AS kabupaten, province[1] AS province,
           list_filter(user_persona, lambda item: item <> 'Others')[1] AS user_persona, age,
           ifnull(neighborhood_tier, lookup_tier) AS neighborhood_tier
    FROM located
)
SELECT msisdn, partition_month, kabupaten, province, user_persona, age,
       ['<18', '18-24', '25-34', '35-44', '45-54', '55+'][
           1 + list_sum([(age >= lowest)::INT FOR lowest IN [18, 25, 35, 45, 55]])::INT
       ] AS age_bin,
       neighborhood_tier,
       MAP {'Upper High': 'High', 'Lower High': 'High', 'Upper Med': 'Med', 'Lower Med': 'Med',
            'Low': 'Low'}[neighborhood_tier] AS neighborhood_tier_grouped
FROM picked
