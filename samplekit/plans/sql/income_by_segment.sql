-- Income of the sampled people per stratum value.
WITH people AS (
    SELECT DISTINCT dimension, value, nik, annual_income
    FROM sample_values JOIN income_labels USING (nik)
    WHERE tax_year = 2025 AND dimension <> 'neighborhood_tier'
), segments AS (
    SELECT dimension, value, count(*) AS n, avg(annual_income) AS mean_income,
           list(annual_income ORDER BY annual_income) AS sorted
    FROM people
    GROUP BY ALL
)
SELECT dimension, value, n AS n_people, mean_income, sorted[(25 * n + 99) // 100] AS p25,
       sorted[(50 * n + 99) // 100] AS p50, sorted[(75 * n + 99) // 100] AS p75,
       sorted[(90 * n + 99) // 100] AS p90
FROM segments
