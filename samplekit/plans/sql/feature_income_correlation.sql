-- Pearson and Spearman correlations between income and the numeric features.
WITH names AS (
    SELECT unnest(['annual_income', 'arpu', 'bundle_tier', 'data_kb', 'roaming_events',
                   'tenure_days', 'topup_amount', 'topup_count']) AS name,
           unnest(range(8)) AS place
), long AS (
    SELECT msisdn, unnest(range(8)) AS place,
           unnest([annual_income, arpu, bundle_tier, data_kb, roaming_events, tenure_days,
                   topup_amount, topup_count]) AS value
    FROM training_table
    WHERE tenure_days IS NOT NULL
), scaled AS (
    SELECT msisdn, name, ln(1 + greatest(value, 0)) AS x,
           rank() OVER (PARTITION BY name ORDER BY value)
               + (count(*) OVER (PARTITION BY name, value) - 1) / 2 AS r
    FROM names LEFT JOIN long USING (place)
)
SELECT a.name AS variable_a, b.name AS variable_b, count(a.msisdn) AS n,
       nullif(corr(a.x, b.x), 'nan') AS pearson, nullif(corr(a.r, b.r), 'nan') AS spearman
FROM scaled a JOIN scaled b ON a.msisdn IS NOT DISTINCT FROM b.msisdn AND a.name < b.name
GROUP BY ALL
