-- Post-stratified mean income per province.
WITH cells AS (
    SELECT province, count(*) AS size, count(annual_income) AS n, avg(annual_income) AS m,
           var_samp(annual_income) AS v, sum(annual_income) AS income
    FROM sampling_frame LEFT JOIN (SELECT * FROM income_labels WHERE tax_year = 2025) USING (nik)
    GROUP BY province, ses_category
    HAVING n >= 2
)
SELECT province, sum(size)::BIGINT AS covered_n, sum(n)::BIGINT AS n_respondents,
       sum(w * m) AS mean_income, sqrt(sum(w * w * (1 - n / size) * v / n)) AS standard_error,
       sum(income) / sum(n) AS unweighted_mean
FROM (SELECT *, size / sum(size) OVER (PARTITION BY province) AS w FROM cells)
GROUP BY province
