-- Each line's totals per month, with every event counted once.
SELECT msisdn, month_start,
       coalesce(sum(charge), 0)::BIGINT AS spend,
       coalesce(sum(volume_kb), 0)::BIGINT AS data_kb,
       coalesce(max(bundle_tier) FILTER (event_type = 'bundle'), 0) AS bundle_tier,
       count(*) FILTER (event_type = 'roaming') AS roaming_events,
       count(*) FILTER (event_type = 'topup') AS topup_count,
       coalesce(sum(amount) FILTER (event_type = 'topup'), 0)::BIGINT AS topup_amount,
       count(*) AS n_events
FROM unique_events
WHERE msisdn IS NOT NULL AND event_day IS NOT NULL
GROUP BY ALL
