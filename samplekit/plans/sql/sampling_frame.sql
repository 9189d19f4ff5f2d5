-- Lines with a valid id and a complete stratum.
WITH lines AS (
    SELECT *,
           [brand, province, user_persona, age_bin, neighborhood_tier_grouped, ses_category]
               AS parts
    FROM valid_identities JOIN base_profile USING (msisdn)
)
SELECT * EXCLUDE (partition_month, age, parts), array_to_string(parts, '||') AS stratum_key
FROM lines
WHERE list_count(parts) = 6
