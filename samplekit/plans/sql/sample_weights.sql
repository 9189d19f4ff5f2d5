-- Frame lines per sampled line, within brand, age bin and class.
WITH lines AS (
    SELECT *, msisdn IN (SELECT msisdn FROM stored_sample) AS sampled FROM sampling_frame
), weighted AS (
    SELECT msisdn, brand, age_bin, ses_category, count(*) OVER cell AS cell_n,
           count(*) FILTER (sampled) OVER cell AS sampled_n, cell_n / sampled_n AS weight
    FROM lines
    WINDOW cell AS (PARTITION BY brand, age_bin, ses_category)
    QUALIFY sampled
)
SELECT *, weight / avg(weight) OVER () AS relative_weight FROM weighted
