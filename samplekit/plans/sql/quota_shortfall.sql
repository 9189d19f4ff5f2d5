-- The provider's wanted mix as quotas, against the lines available.
WITH cells AS (
    SELECT age_bin, ses_category, (SELECT n FROM unstratified_size) AS n, target_weight,
           sum(target_weight) OVER () AS weights,
           (SELECT count(*) FROM sampling_frame f
            WHERE f.age_bin = t.age_bin AND f.ses_category = t.ses_category) AS available
    FROM quota_targets t
    WHERE target_weight > 0
), quotas AS (
    SELECT *,
           (n * target_weight // weights + (
               row_number() OVER (ORDER BY n * target_weight % weights DESC, age_bin, ses_category)
               <= n - sum(n * target_weight // weights) OVER ()
           )::INT)::BIGINT AS quota
    FROM cells
)
SELECT age_bin, ses_category, quota, available, least(quota, available) AS planned,
       quota - planned AS shortfall
FROM quotas
