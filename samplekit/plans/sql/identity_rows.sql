-- The rows of both identity tables, with the brand that each number's prefix is assigned to.
SELECT *,
       CASE WHEN left(msisdn, 5) IN ('62814', '62815', '62816', '62855', '62856', '62857', '62858')
                 THEN 'brand_a'
            WHEN left(msisdn, 5) IN ('62895', '62896', '62897', '62898', '62899')
                 THEN 'brand_b'
       END AS brand
FROM (
    SELECT 'identity_a' AS source_table, 'brand_a' AS table_brand, * FROM identity_a
    UNION ALL
    SELECT 'identity_b', 'brand_b', * FROM identity_b
)
