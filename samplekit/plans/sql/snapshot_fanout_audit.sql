-- The rows that each line gets from joining the unreduced sources.
WITH recent_classes AS (
    SELECT msisdn FROM subscriber_ses WHERE partition_month >= DATE '2026-03-01'
), lines AS (
    SELECT msisdn, brand, count(*) AS rows_per_line
    FROM valid_identities
    JOIN subscriber_profile USING (msisdn)
    LEFT JOIN recent_classes USING (msisdn)
    LEFT JOIN geohash_tier ON geohash_6 = geohash[1:6]
    WHERE partition_month >= DATE '2026-03-01'
    GROUP BY ALL
)
SELECT brand, rows_per_line, count(*) AS n_lines, sum(rows_per_line - 1)::BIGINT AS n_surplus_rows
FROM lines
GROUP BY ALL
