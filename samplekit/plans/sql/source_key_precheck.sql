-- How far each source is from having one row per key.
WITH keyed(source_table, id, day, content) AS (
    SELECT source_table, msisdn, dt_id, to_json([nik]) FROM identity_rows
    UNION ALL
    SELECT 'subscriber_profile', msisdn, partition_month, to_json(p) FROM subscriber_profile p
    UNION ALL
    SELECT 'subscriber_ses', msisdn, partition_month, to_json(s) FROM subscriber_ses s
    UNION ALL
    SELECT 'geohash_tier', geohash_6, NULL, to_json(t) FROM geohash_tier t
), per_key AS (
    SELECT source_table, id, day, count(*) AS copies, count(DISTINCT content) AS variants
    FROM keyed
    GROUP BY ALL
), sources(source_table) AS (
    VALUES ('identity_a'), ('identity_b'), ('subscriber_profile'), ('subscriber_ses'),
           ('geohash_tier')
)
SELECT source_table, coalesce(sum(copies), 0)::BIGINT AS n_rows,
       coalesce(sum(copies) FILTER (id IS NULL), 0)::BIGINT AS n_null_key, count(id) AS n_keys,
       count(id) FILTER (copies > 1) AS n_repeated_keys,
       count(id) FILTER (variants > 1) AS n_conflicting_keys, n_rows = n_keys AS passed
FROM sources LEFT JOIN per_key USING (source_table)
GROUP BY source_table
