-- The twenty lines with the most usage rows.
SELECT (row_number() OVER (ORDER BY count(*) DESC, msisdn))::INT AS rank_no, msisdn,
       count(*) AS approx_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM usage_events
WHERE msisdn IS NOT NULL
GROUP BY msisdn
QUALIFY rank_no <= 20
