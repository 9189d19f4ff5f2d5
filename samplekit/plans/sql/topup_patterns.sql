-- Each line's top-up amounts and the gaps between them.
WITH topups AS (
    SELECT msisdn, amount, event_ts, count(*) OVER (PARTITION BY msisdn, amount) AS repeats,
           (epoch_us(event_ts) - lag(epoch_us(event_ts))
               OVER (PARTITION BY msisdn ORDER BY event_ts))
               / 3600e6 AS gap
    FROM unique_events
    WHERE event_type = 'topup' AND amount > 0 AND msisdn IS NOT NULL AND event_ts IS NOT NULL
)
SELECT msisdn, count(*) AS n_topups, sum(amount)::BIGINT AS total_amount,
       list(amount ORDER BY amount)[(count(*) + 1) // 2] AS median_amount,
       first(amount ORDER BY repeats DESC, amount) AS usual_amount, max(event_ts) AS last_topup,
       avg(gap) AS mean_gap_hours, max(gap) AS max_gap_hours, count(*) FILTER (gap < 24) AS n_quick
FROM topups
GROUP BY msisdn
