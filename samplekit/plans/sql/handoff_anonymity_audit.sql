-- Group sizes under four growing sets of shared fields.
WITH described AS (
    SELECT wave, msisdn,
           [province, age_bin, ses_category, neighborhood_tier_grouped, user_persona, kabupaten,
            neighborhood_tier] AS fields
    FROM stored_sample
), members AS (
    SELECT DISTINCT wave, msisdn, unnest([1, 2, 3, 4]) AS field_set,
           unnest([fields[1:2], fields[1:4], fields[1:5], fields]) AS shared
    FROM described
)
SELECT wave, field_set, count(DISTINCT msisdn) AS n_lines, count(DISTINCT shared) AS n_groups,
       min(size) AS min_size, count(*) FILTER (size = 1) AS n_singletons,
       count(DISTINCT msisdn) FILTER (size < 5) AS n_lines_at_risk
FROM (SELECT *, count(*) OVER (PARTITION BY wave, field_set, shared) AS size FROM members)
GROUP BY ALL
