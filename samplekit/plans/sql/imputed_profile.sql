-- Ages filled with the province's lower median, classes with the area's commonest.
WITH counted AS (
    SELECT *,
           count(ses_category) OVER (PARTITION BY province, neighborhood_tier_grouped, ses_category)
               AS n_in_area,
           count(ses_category) OVER (PARTITION BY ses_category) AS n_overall
    FROM base_profile
), filled AS (
    SELECT *,
           coalesce(age, quantile_disc(age, 0.5) OVER (PARTITION BY province),
                    quantile_disc(age, 0.5) OVER ()) AS new_age,
           coalesce(ses_category,
                    first_value(ses_category) OVER (
                        PARTITION BY province, neighborhood_tier_grouped
                        ORDER BY n_in_area DESC, ses_category),
                    first_value(ses_category) OVER (ORDER BY n_overall DESC, ses_category))
                        AS new_class
    FROM counted
)
SELECT msisdn, new_age AS age, new_class AS ses_category,
       filled.age IS DISTINCT FROM new_age AS age_imputed,
       filled.ses_category IS DISTINCT FROM new_class AS ses_imputed
FROM filled
