-- Null and blank values per month and profile field. Each field is handled as a list of texts.
WITH fields AS (
    SELECT partition_month,
           unnest(['kabupaten', 'province', 'user_persona', 'age', 'neighborhood_tier', 'geohash'])
               AS field_name,
           unnest([kabupaten, province, user_persona, if(age IS NULL, NULL, [age::VARCHAR]),
                   if(neighborhood_tier IS NULL, NULL, [neighborhood_tier]),
                   if(geohash IS NULL, NULL, [geohash])]) AS texts
    FROM subscriber_profile
)
SELECT partition_month, field_name, count(*) AS n_rows, count(*) - count(texts) AS n_null,
       count(*) FILTER (len([t FOR t IN texts IF regexp_matches(t, '[^ ]')]) = 0) AS n_blank,
       100 * (n_null + n_blank) / n_rows AS missing_pct, missing_pct < 5 AS passed
FROM fields
GROUP BY partition_month, field_name
