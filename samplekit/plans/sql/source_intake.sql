-- Usable and unusable rows per source and date.
WITH arrivals AS (
    SELECT source_table, dt_id AS snapshot_date, msisdn FROM identity_rows
    UNION ALL SELECT 'subscriber_profile', partition_month, msisdn FROM subscriber_profile
    UNION ALL SELECT 'subscriber_ses', partition_month, msisdn FROM subscriber_ses
)
SELECT source_table, snapshot_date, count(*) FILTER (usable) AS n_loaded,
       count(*) FILTER (usable IS NOT TRUE) AS n_quarantined,
       count(DISTINCT msisdn) FILTER (usable) AS n_lines
FROM (SELECT *, regexp_full_match(msisdn, '62[0-9]{8,13}') AS usable FROM arrivals)
GROUP BY ALL
