-- Each account's eligibility for sampling.
WITH activity AS (
    SELECT msisdn, count(*) AS n
    FROM unique_events
    WHERE event_day BETWEEN DATE '2026-01-01' AND DATE '2026-03-31'
    GROUP BY msisdn
)
SELECT msisdn, (DATE '2026-04-01' - activated_on)::INT AS tenure_days,
       coalesce(n, 0) AS n_recent_events,
       CASE WHEN coalesce(line_status <> 'active', true) THEN 'inactive'
            WHEN coalesce(sharing_restricted, true) THEN 'restricted'
            WHEN coalesce(tenure_days < 180, true) THEN 'short_tenure'
            WHEN n_recent_events = 0 THEN 'no_usage'
            WHEN age IS NULL THEN 'no_age'
            WHEN age < 18 THEN 'minor'
            ELSE 'eligible'
       END AS verdict
FROM subscriber_accounts LEFT JOIN activity USING (msisdn) LEFT JOIN base_profile USING (msisdn)
