-- Roaming events joined into trips.
WITH gaps AS (
    SELECT *,
           epoch_us(event_ts) - lag(epoch_us(event_ts)) OVER (PARTITION BY msisdn ORDER BY event_ts)
               AS gap
    FROM unique_events
    WHERE event_type = 'roaming' AND msisdn IS NOT NULL AND event_ts IS NOT NULL
), numbered AS (
    SELECT *,
           1 + count(*) FILTER (gap > 72 * 3600e6) OVER (PARTITION BY msisdn ORDER BY event_ts)
               AS trip_no
    FROM gaps
)
SELECT msisdn, trip_no, min(event_ts) AS started, max(event_ts) AS ended, count(*) AS n_events,
       coalesce(sum(amount), 0)::BIGINT AS amount, count(DISTINCT country) AS n_countries,
       first(country ORDER BY visits DESC, country) AS main_country
FROM (SELECT *, count(country) OVER (PARTITION BY msisdn, trip_no, country) AS visits FROM numbered)
GROUP BY msisdn, trip_no
