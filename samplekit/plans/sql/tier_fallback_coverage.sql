-- Profile rows by the origin of their neighbourhood tier.
WITH cells AS (
    SELECT geohash_6, min(neighborhood_tier) AS lookup_tier FROM geohash_tier GROUP BY ALL
)
SELECT CASE WHEN regexp_matches(msisdn, '^628(1[4-6]|5[5-8])') THEN 'brand_a'
            WHEN regexp_matches(msisdn, '^6289[5-9]') THEN 'brand_b'
       END AS brand,
       partition_month,
       CASE WHEN neighborhood_tier IS NOT NULL THEN 'direct'
            WHEN lookup_tier IS NOT NULL THEN 'lookup'
            WHEN length(geohash) >= 6 THEN 'unrated_cell'
            ELSE 'no_geohash'
       END AS tier_source,
       count(*) AS n_rows, count(neighborhood_tier = lookup_tier) AS n_both,
       count(*) FILTER (neighborhood_tier <> lookup_tier) AS n_disagree
FROM subscriber_profile LEFT JOIN cells ON geohash_6 = geohash[1:6]
GROUP BY ALL
