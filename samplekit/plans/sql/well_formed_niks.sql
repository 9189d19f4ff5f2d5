-- Every well-formed national id that occurs in the identity tables or the stored sample.
SELECT nik
FROM (SELECT nik FROM identity_rows UNION SELECT nik FROM stored_sample)
WHERE regexp_full_match(nik, '[0-9]{16}')
  AND (substr(nik, 7, 2) BETWEEN '01' AND '31' OR substr(nik, 7, 2) BETWEEN '41' AND '71')
  AND substr(nik, 9, 2) BETWEEN '01' AND '12'
