-- The age in the national id against the age in the profile.
SELECT msisdn, if(nik[7:8] > '40', 'F', 'M') AS sex,
       try(make_date(nik[11:12]::INT + if(nik[11:12] <= '25', 2000, 1900), nik[9:10]::INT,
                     nik[7:8]::INT - if(sex = 'F', 40, 0))) AS birth_date,
       ((strftime(partition_month, '%Y%m%d')::INT - strftime(birth_date, '%Y%m%d')::INT) // 10000)
           AS nik_age,
       age AS profile_age,
       CASE WHEN birth_date IS NULL THEN 'impossible_date'
            WHEN age IS NULL THEN 'no_age'
            WHEN age NOT BETWEEN nik_age - 1 AND nik_age + 1 THEN 'mismatch'
            ELSE 'ok'
       END AS verdict
FROM valid_identities JOIN base_profile USING (msisdn)
