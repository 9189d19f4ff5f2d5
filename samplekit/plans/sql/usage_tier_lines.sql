-- Each frame line's recent spend and usage tier.
WITH recent AS (
    SELECT msisdn, sum(charge)::BIGINT AS charges
    FROM unique_events
    WHERE event_day BETWEEN DATE '2026-01-01' AND DATE '2026-03-31'
    GROUP BY msisdn
)
SELECT msisdn, coalesce(charges, 0) AS spend, province,
       CASE WHEN spend <= 0 THEN 'none' WHEN spend < 10000 THEN 'low' WHEN spend < 50000 THEN 'mid'
            ELSE 'high'
       END AS usage_tier
FROM sampling_frame LEFT JOIN recent USING (msisdn)
