-- Each usage event once, with its UTC day and month and what it adds to revenue.
SELECT DISTINCT * EXCLUDE (note),
       make_timestamp(epoch_us(event_ts))::DATE AS event_day,
       date_trunc('month', event_day)::DATE AS month_start,
       CASE WHEN event_type IS DISTINCT FROM 'topup' THEN amount END AS charge
FROM usage_events
