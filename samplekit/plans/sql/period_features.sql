-- Each account's usage features for the label year ('old') and the scoring period ('new').
WITH periods AS (
    SELECT msisdn, unnest(['old', 'new']) AS period,
           unnest([DATE '2025-01-01', DATE '2025-04-01']) AS first_day
    FROM subscriber_accounts
)
SELECT periods.msisdn, period, coalesce(sum(charge), 0)::BIGINT / 12 AS arpu,
       coalesce(sum(volume_kb), 0)::BIGINT AS data_kb,
       coalesce(max(bundle_tier) FILTER (event_type = 'bundle'), 0) AS bundle_tier,
       count(*) FILTER (event_type = 'roaming') AS roaming_events,
       count(*) FILTER (event_type = 'topup') AS topup_count,
       coalesce(sum(amount) FILTER (event_type = 'topup'), 0)::BIGINT AS topup_amount
FROM periods
LEFT JOIN unique_events e
    ON e.msisdn = periods.msisdn AND event_day BETWEEN first_day AND first_day + 364
GROUP BY periods.msisdn, period
