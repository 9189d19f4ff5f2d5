-- Sampled lines outside Tukey's fences.
WITH metrics AS (
    SELECT msisdn,
           unnest(['spend', 'data_kb', 'topup_count', 'topup_amount', 'tenure_days']) AS metric,
           unnest([round(12 * arpu)::BIGINT, data_kb, topup_count, topup_amount, tenure_days])
               AS metric_value
    FROM subscriber_features
    WHERE msisdn IN (SELECT msisdn FROM stored_sample)
), quartiles AS (
    SELECT metric, list_sort(list(metric_value)) AS sorted,
           sorted[(count(metric_value) + 3) // 4] AS q1,
           sorted[(3 * count(metric_value) + 3) // 4] AS q3
    FROM metrics
    GROUP BY metric
)
SELECT msisdn, metric, metric_value, q1, q3, if(metric_value < q1, 'low', 'high') AS side
FROM metrics JOIN quartiles USING (metric)
WHERE metric_value NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
