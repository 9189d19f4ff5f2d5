-- One record per line, blurred until five are alike.
WITH records AS (
    SELECT DISTINCT ON (msisdn) kabupaten, province, age_bin, ses_category
    FROM stored_sample
    ORDER BY wave DESC, kabupaten, province, age_bin, ses_category
), exact AS (
    SELECT *, count(*) OVER (PARTITION BY kabupaten, province, age_bin, ses_category) AS crowd
    FROM records
), no_district AS (
    SELECT * REPLACE ('*' AS kabupaten,
                      count(*) OVER (PARTITION BY province, age_bin, ses_category) AS crowd)
    FROM exact
    WHERE exact.crowd < 5
), no_province AS (
    SELECT * REPLACE ('*' AS province, count(*) OVER (PARTITION BY age_bin, ses_category) AS crowd)
    FROM no_district
    WHERE no_district.crowd < 5
)
SELECT * EXCLUDE (crowd)
FROM (SELECT *, 0 AS blur FROM exact
      UNION ALL SELECT *, 1 FROM no_district
      UNION ALL SELECT *, 2 FROM no_province)
WHERE crowd >= 5
