-- The lowest published tickets of each stratum, one line per person.
WITH people AS (
    SELECT DISTINCT ON (nik) nik, msisdn, brand, stratum_key, sha256(nik || '||audit-1') AS ticket
    FROM sampling_frame
    ORDER BY msisdn
), strata AS (
    SELECT stratum_key, brand, count(*) AS n, sum(count(*)) OVER (PARTITION BY brand) AS brand_n,
           if(brand_n >= 25000, 25000, (brand_n + 4) // 5) AS target
    FROM people
    GROUP BY stratum_key, brand
), quotas AS (
    SELECT stratum_key,
           target * n // brand_n + (
               row_number() OVER (PARTITION BY brand
                                  ORDER BY target * n % brand_n DESC, stratum_key)
               <= target - sum(target * n // brand_n) OVER (PARTITION BY brand)
           )::INT AS quota
    FROM strata
)
SELECT people.*, row_number() OVER (PARTITION BY stratum_key ORDER BY ticket, nik) AS draw_no
FROM people JOIN quotas USING (stratum_key)
QUALIFY draw_no <= quota
