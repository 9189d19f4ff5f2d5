-- Expected match rate and mix of the three sampling strategies.
WITH strata AS (
    SELECT DISTINCT age_bin, ses_category, stratum_key, stratum_n, quota
    FROM sampling_frame JOIN stratum_quotas USING (stratum_key)
), cells AS (
    SELECT age_bin, ses_category, sum(quota) AS stratified_n,
           sum(stratum_n) / (SELECT frame_n FROM unstratified_size) AS frame_share
    FROM strata
    GROUP BY age_bin, ses_category
), counts AS (
    SELECT frame_share, coalesce(expected_match_pct, 40) AS guess,
           unnest(['random', 'stratified', 'quota']) AS strategy,
           unnest([frame_share * (SELECT n FROM unstratified_size), stratified_n,
                   coalesce(planned, 0)]) AS expected
    FROM cells
    LEFT JOIN quota_shortfall USING (age_bin, ses_category)
    LEFT JOIN quota_targets USING (age_bin, ses_category)
), shares AS (
    SELECT *, expected / nullif(sum(expected) OVER (PARTITION BY strategy), 0) AS share FROM counts
)
SELECT strategy, round(coalesce(sum(expected), 0))::BIGINT AS sample_n,
       sum(share * guess) AS match_pct, 100 / nullif(match_pct, 0) AS multiplier,
       sum(least(share, frame_share)) FILTER (share IS NOT NULL) AS mix_overlap
FROM (SELECT unnest(['random', 'stratified', 'quota']) AS strategy)
LEFT JOIN shares USING (strategy)
GROUP BY strategy
