-- Unsalted hashes and well-formed ids only.
SELECT DISTINCT sha256(msisdn) AS hash_msisdn, nik
FROM stored_sample JOIN well_formed_niks USING (nik)
