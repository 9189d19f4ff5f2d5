-- Lines to submit per brand, province and assumed match rate.
WITH segments AS (
    SELECT brand, province, unnest([30, 40, 50, 60, 70]) AS match_pct, count(*) AS frame_n,
           (target * count(*) + brand_n - 1) // brand_n AS wanted
    FROM sampling_frame JOIN stratum_quotas USING (stratum_key, brand)
    GROUP BY brand, province, target, brand_n
)
SELECT *, (wanted * 100 + match_pct - 1) // match_pct AS raw_n, raw_n <= frame_n AS feasible,
       (sum(raw_n) OVER (PARTITION BY brand, match_pct))::BIGINT AS brand_raw_n
FROM segments
