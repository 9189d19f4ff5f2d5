-- Each stratum value's share of the frame, of its submitted lines and of its labelled lines.
WITH lines AS (
    SELECT msisdn IN (SELECT msisdn FROM stored_sample) AS submitted,
           nik IN (SELECT nik FROM income_labels) AS labelled,
           unnest(['brand', 'province', 'user_persona', 'age_bin', 'neighborhood_tier_grouped',
                   'ses_category']) AS dimension,
           unnest([brand, province, user_persona, age_bin, neighborhood_tier_grouped,
                   ses_category]) AS value
    FROM sampling_frame
), counts AS (
    SELECT dimension, value, count(*) AS n_frame, count(*) FILTER (submitted) AS n_submitted,
           count(*) FILTER (submitted AND labelled) AS n_labelled
    FROM lines
    GROUP BY ALL
), shares AS (
    SELECT *, 100 * n_frame / sum(n_frame) OVER whole AS frame_pct,
           100 * n_submitted / nullif(sum(n_submitted) OVER whole, 0) AS submitted_pct,
           100 * n_labelled / nullif(sum(n_labelled) OVER whole, 0) AS labelled_pct
    FROM counts
    WINDOW whole AS (PARTITION BY dimension)
)
SELECT *, submitted_pct - frame_pct AS draw_gap, labelled_pct - submitted_pct AS match_gap
FROM shares
