-- Lines drawn against lines expected, per wave and stratum.
WITH found AS (
    SELECT wave,
           brand || '||' || province || '||' || user_persona || '||' || age_bin || '||'
               || neighborhood_tier_grouped || '||' || ses_category AS stratum_key,
           count(DISTINCT msisdn) AS lines
    FROM stored_sample
    WHERE stratum_key IS NOT NULL
    GROUP BY ALL
), sizes AS (
    SELECT wave, brand, count(DISTINCT msisdn) AS n FROM stored_sample GROUP BY ALL
), quotas AS (
    SELECT wave, stratum_key,
           n * stratum_n // brand_n + (
               row_number() OVER (wave_brand ORDER BY n * stratum_n % brand_n DESC, stratum_key)
               <= n - sum(n * stratum_n // brand_n) OVER wave_brand
           )::INT AS slots
    FROM sizes JOIN stratum_quotas USING (brand)
    WINDOW wave_brand AS (PARTITION BY wave, brand)
)
SELECT wave, stratum_key, coalesce(slots, 0) AS expected, coalesce(lines, 0) AS drawn,
       drawn - expected AS gap,
       CASE WHEN stratum_key NOT IN (SELECT stratum_key FROM sampling_frame) THEN 'unknown_stratum'
            ELSE ['short', 'met', 'over'][sign(gap) + 2]
       END AS verdict
FROM quotas FULL JOIN found USING (wave, stratum_key)
WHERE slots > 0 OR lines > 0
