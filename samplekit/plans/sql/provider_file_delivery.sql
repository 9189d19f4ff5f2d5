-- The rows of each wave that the provider can use, under the trial salt.
WITH usable AS (
    SELECT DISTINCT * EXCLUDE (brand, submitted_on)
    FROM stored_sample JOIN well_formed_niks USING (nik)
)
SELECT wave, sha256(msisdn || '||SALT_PLACEHOLDER') AS hash_msisdn, * EXCLUDE (wave, msisdn)
FROM usable
QUALIFY count(*) OVER (PARTITION BY wave, msisdn) = 1
