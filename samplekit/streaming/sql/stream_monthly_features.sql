-- The monthly signals once all events have arrived.
SELECT msisdn, month_start, coalesce(sum(charge), 0)::BIGINT AS spend,
       coalesce(sum(volume_kb), 0)::BIGINT AS data_kb,
       coalesce(max(bundle_tier) FILTER (event_type = 'bundle'), 0) AS bundle_tier,
       count(*) FILTER (event_type = 'roaming') AS roaming_events,
       count(*) FILTER (event_type = 'topup') AS topup_count,
       coalesce(sum(amount) FILTER (event_type = 'topup'), 0)::BIGINT AS topup_amount
FROM unique_events JOIN subscriber_accounts USING (msisdn)
WHERE event_ts IS NOT NULL
GROUP BY msisdn, month_start
