-- Each label against the person's middle one; of two, the one nearer to everybody's median.
WITH middles AS (
    SELECT nik, quantile_disc(annual_income, 0.5) AS low, -quantile_disc(-annual_income, 0.5) AS high,
           (SELECT quantile_disc(annual_income, 0.5) FROM income_labels) AS typical
    FROM income_labels
    GROUP BY nik
    HAVING count(*) > 1
)
SELECT nik, tax_year, annual_income,
       if(low::HUGEINT * high < typical::HUGEINT * typical, high, low) AS usual_income,
       annual_income / usual_income AS ratio, ratio >= 5 OR ratio <= 0.2 AS suspect
FROM income_labels JOIN middles USING (nik)
