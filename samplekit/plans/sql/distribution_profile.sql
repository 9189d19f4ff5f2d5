-- Distinct sampled lines per value, and their percentage rounded half up.
WITH counts AS (
    SELECT dimension, if(dimension = 'ses_category', ifnull(value, '(null)'), value) AS shown,
           count(DISTINCT msisdn) AS n,
           (SELECT count(DISTINCT msisdn) FROM stored_sample) AS n_lines
    FROM sample_values
    GROUP BY dimension, shown
)
SELECT dimension, shown AS value, n, ((100000 * n // n_lines + 5) // 10) / 100 AS pct FROM counts
