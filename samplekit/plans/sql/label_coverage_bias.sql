-- Log-scale features of sampled lines with and without a label.
WITH names AS (
    SELECT unnest(['arpu', 'data_kb', 'bundle_tier', 'roaming_events', 'topup_count',
                   'topup_amount', 'tenure_days']) AS feature,
           unnest(range(7)) AS place
), long AS (
    SELECT msisdn IN (SELECT msisdn FROM training_table) AS labelled, unnest(range(7)) AS place,
           unnest([arpu, data_kb, bundle_tier, roaming_events, topup_count, topup_amount,
                   tenure_days]) AS value
    FROM subscriber_features
    WHERE msisdn IN (SELECT msisdn FROM stored_sample)
), logs AS (
    SELECT *, ln(1 + greatest(value, 0)) AS x FROM long WHERE value IS NOT NULL
)
SELECT feature, count(x) FILTER (labelled) AS n_labelled,
       count(x) FILTER (NOT labelled) AS n_unlabelled,
       avg(x) FILTER (labelled) AS mean_labelled, avg(x) FILTER (NOT labelled) AS mean_unlabelled,
       (mean_labelled - mean_unlabelled) / nullif(
           sqrt((var_samp(x) FILTER (labelled) + var_samp(x) FILTER (NOT labelled)) / 2), 0
       ) AS std_difference
FROM names LEFT JOIN logs USING (place)
GROUP BY feature
