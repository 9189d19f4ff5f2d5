-- Each brand's target shared among its strata by largest remainder.
WITH strata AS (
    SELECT stratum_key, brand, count(*) AS stratum_n,
           (sum(count(*)) OVER (PARTITION BY brand))::BIGINT AS brand_n
    FROM sampling_frame
    GROUP BY stratum_key, brand
), shares AS (
    SELECT *, if(brand_n >= 25000, 25000, (brand_n + 4) // 5) AS target,
           target * stratum_n // brand_n AS floor_quota
    FROM strata
)
SELECT *,
       floor_quota + (
           row_number() OVER (PARTITION BY brand
                              ORDER BY target * stratum_n % brand_n DESC, stratum_key)
           <= target - sum(floor_quota) OVER (PARTITION BY brand)
       )::INT AS quota
FROM shares
