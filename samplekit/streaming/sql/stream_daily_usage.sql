-- The daily totals once all events have arrived.
SELECT event_day, event_type, count(*) FILTER (NOT late) AS n_events,
       coalesce(sum(e.amount) FILTER (NOT late), 0)::BIGINT AS amount,
       coalesce(sum(e.volume_kb) FILTER (NOT late), 0)::BIGINT AS volume_kb,
       count(*) FILTER (late) AS n_late,
       coalesce(sum(e.amount) FILTER (late), 0)::BIGINT AS late_amount
FROM (SELECT *, epoch_us(received_ts) - epoch_us(event_ts) > 48 * 3600e6 AS late
      FROM unique_events) e
WHERE event_ts IS NOT NULL
GROUP BY event_day, event_type
