-- Matched among submitted people, per wave and segment.
WITH segments AS (
    SELECT wave, nik, dimension, value FROM sample_values WHERE dimension <> 'neighborhood_tier'
    UNION ALL
    SELECT wave, nik, 'all', 'all' FROM stored_sample
), people AS (
    SELECT unnest([wave, NULL]) AS wave, dimension, value, nik,
           nik IN (SELECT nik FROM provider_returns WHERE match_status = 'matched') AS found
    FROM segments
    WHERE nik IS NOT NULL
)
SELECT wave, dimension, value, count(DISTINCT nik) AS n_submitted,
       count(DISTINCT nik) FILTER (found) AS n_matched, n_matched / n_submitted AS match_rate,
       5 * n_matched < 2 * n_submitted AS low_match
FROM people
GROUP BY wave, dimension, value
