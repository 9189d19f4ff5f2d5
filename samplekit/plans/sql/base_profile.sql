-- Each line's latest recent profile, with its latest known socioeconomic class.
WITH latest AS (
    SELECT DISTINCT ON (msisdn) *
    FROM profile_snapshots
    WHERE partition_month >= DATE '2026-03-01'
    ORDER BY partition_month DESC, province, kabupaten, user_persona, age, neighborhood_tier
), classes AS (
    SELECT msisdn, first(cat ORDER BY partition_month DESC, cat) AS ses_category
    FROM subscriber_ses
    WHERE partition_month >= DATE '2026-03-01' AND cat IS NOT NULL
    GROUP BY msisdn
)
SELECT * FROM latest LEFT JOIN classes USING (msisdn)
