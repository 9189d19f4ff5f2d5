-- Identity rows of all dates with a well-formed id and a number of their own table's brand.
SELECT dt_id, msisdn, nik, brand
FROM identity_rows
WHERE brand = table_brand AND nik IN (SELECT nik FROM well_formed_niks)
