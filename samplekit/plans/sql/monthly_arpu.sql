-- Revenue per active line by month, plan and device.
WITH months AS (
    SELECT month_start, plan_type, device_segment, count(DISTINCT msisdn) AS active_lines,
           coalesce(sum(charge), 0)::BIGINT AS revenue, revenue / active_lines AS arpu
    FROM unique_events JOIN subscriber_accounts USING (msisdn)
    WHERE event_ts IS NOT NULL
    GROUP BY month_start, plan_type, device_segment
)
SELECT later.*, later.arpu / nullif(earlier.arpu, 0) AS arpu_ratio
FROM months later
LEFT JOIN months earlier
    ON earlier.month_start + INTERVAL 1 MONTH = later.month_start
   AND earlier.plan_type IS NOT DISTINCT FROM later.plan_type
   AND earlier.device_segment IS NOT DISTINCT FROM later.device_segment
