-- The strata of each month's own frame, and where their lines were the month before.
WITH registered AS (
    SELECT msisdn, brand, date_trunc('month', dt_id) AS month FROM valid_registrations GROUP BY ALL
), classes AS (
    SELECT msisdn, partition_month, min(cat) AS cat FROM subscriber_ses GROUP BY ALL
), snapshots AS (
    SELECT DISTINCT ON (msisdn, partition_month) *, date_trunc('month', partition_month) AS month
    FROM profile_snapshots
    ORDER BY province, kabupaten, user_persona, age, neighborhood_tier
), lines AS (
    SELECT msisdn, partition_month,
           [brand, province, user_persona, age_bin, neighborhood_tier_grouped, cat] AS parts,
           array_to_string(parts, '||') AS stratum_key
    FROM snapshots
    JOIN registered USING (msisdn, month)
    JOIN classes USING (msisdn, partition_month)
    WHERE list_count(parts) = 6
), calendar AS (
    SELECT partition_month, lag(partition_month) OVER (ORDER BY partition_month) AS month_before
    FROM subscriber_profile
    GROUP BY partition_month
)
SELECT later.partition_month, later.stratum_key, count(*) AS stratum_n,
       count(*) FILTER (earlier.stratum_key = later.stratum_key) AS n_stayed,
       count(*) FILTER (earlier.stratum_key <> later.stratum_key) AS n_moved,
       count(*) FILTER (earlier.stratum_key IS NULL) AS n_new
FROM lines later
JOIN calendar USING (partition_month)
LEFT JOIN lines earlier ON earlier.msisdn = later.msisdn AND earlier.partition_month = month_before
GROUP BY ALL
