-- Each wave's shares against the base's.
WITH counts AS (
    SELECT wave, dimension, value, count(DISTINCT msisdn) AS in_sample, 0 AS in_base
    FROM sample_values
    WHERE dimension NOT IN ('brand', 'neighborhood_tier')
    GROUP BY wave, dimension, value
    UNION ALL
    SELECT unnest((SELECT list(DISTINCT wave) FROM stored_sample)), dimension, value, 0, count(*)
    FROM base_values
    GROUP BY dimension, value
), paired AS (
    SELECT wave, dimension, value, max(in_sample) AS n_sample, max(in_base) AS n_base
    FROM counts
    GROUP BY ALL
)
SELECT *, 100 * n_sample / nullif(sum(n_sample) OVER whole, 0) AS sample_pct,
       100 * n_base / nullif(sum(n_base) OVER whole, 0) AS base_pct,
       sample_pct - base_pct AS diff_points
FROM paired
WINDOW whole AS (PARTITION BY wave, dimension)
