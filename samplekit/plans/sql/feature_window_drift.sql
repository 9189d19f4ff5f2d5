-- Accounts per old decile bin in the two periods.
WITH long AS (
    SELECT period,
           unnest(['arpu', 'data_kb', 'bundle_tier', 'roaming_events', 'topup_count',
                   'topup_amount']) AS feature,
           unnest([arpu, data_kb, bundle_tier, roaming_events, topup_count, topup_amount]) AS value
    FROM period_features
), old_values AS (
    SELECT feature, count(*) AS n, list(value ORDER BY value) AS sorted
    FROM long
    WHERE period = 'old'
    GROUP BY feature
), deciles AS (
    SELECT feature, n, list_distinct([sorted[(k * n + 9) // 10] FOR k IN range(1, 10)]) AS edges
    FROM old_values
), bins AS (
    SELECT feature, n, len([e FOR e IN edges IF e < value])::INT AS bin,
           count(*) FILTER (period = 'old') AS n_old, count(*) FILTER (period = 'new') AS n_new
    FROM long JOIN deciles USING (feature)
    GROUP BY ALL
)
SELECT feature, bin, n_old, n_new,
       (n_new / n - n_old / n) * ln(nullif(n_new, 0) / nullif(n_old, 0)) AS psi_part
FROM bins
