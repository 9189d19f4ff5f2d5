-- Lines outside their district's usual province.
WITH lines AS (
    SELECT msisdn, kabupaten, province,
           count(*) OVER (PARTITION BY kabupaten, province) / count(*) OVER (PARTITION BY kabupaten)
               AS share
    FROM base_profile
    WHERE kabupaten IS NOT NULL AND province IS NOT NULL
)
SELECT msisdn, kabupaten, province, first_value(province) OVER district AS usual_province,
       first_value(share) OVER district AS usual_share
FROM lines
WINDOW district AS (PARTITION BY kabupaten ORDER BY share DESC, province)
QUALIFY province <> usual_province
