-- The sample with its numbers hashed under the trial salt.
SELECT sha256(msisdn || '||SALT_PLACEHOLDER') AS hash_msisdn,
       * EXCLUDE (msisdn, brand, wave, submitted_on)
FROM stored_sample
