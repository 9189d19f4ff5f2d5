-- Chi-square and distance between each wave's brands and the frame.
WITH shares AS (
    SELECT brand, dimension, value,
           count(*) / sum(count(*)) OVER (PARTITION BY brand, dimension) AS share
    FROM sampling_frame JOIN base_values USING (msisdn)
    GROUP BY brand, dimension, value
), seen AS (
    SELECT wave, brand, dimension, value, count(DISTINCT msisdn) AS lines
    FROM sample_values
    GROUP BY ALL
), cells AS (
    SELECT wave, brand, dimension, share, coalesce(lines, 0) AS observed,
           (sum(lines) OVER (PARTITION BY wave, brand, dimension))::BIGINT AS n
    FROM (SELECT DISTINCT wave, brand FROM stored_sample)
    JOIN shares USING (brand)
    LEFT JOIN seen USING (wave, brand, dimension, value)
)
SELECT wave, brand, dimension, n, count(*) AS n_values, count(*) FILTER (observed = 0) AS n_unseen,
       sum((observed - n * share) ** 2 / (n * share)) AS chi_square,
       sum(abs(observed - n * share) / (2 * n)) AS distance
FROM cells
WHERE n > 0
GROUP BY ALL
