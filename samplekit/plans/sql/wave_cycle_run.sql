-- The history after two further waves of new, eligible people, with the answers to each submission.
WITH sending_days (submitted_on) AS (
    VALUES (DATE '2026-04-08'), (DATE '2026-04-15')
), cleared AS (
    SELECT DISTINCT submitted_on, msisdn, nik, brand,
           concat_ws('||', brand, f.province, f.ses_category) AS stratum
    FROM sampling_frame f JOIN base_profile USING (msisdn) JOIN subscriber_accounts USING (msisdn)
    JOIN unique_events USING (msisdn)
    JOIN sending_days ON event_day BETWEEN submitted_on - 90 AND submitted_on - 1
    WHERE line_status = 'active' AND NOT sharing_restricted AND age >= 18
        AND submitted_on - activated_on >= 180
), history_0 AS (
    SELECT DISTINCT wave, submitted_on, msisdn, nik FROM stored_sample
), people_1 AS (
    SELECT DISTINCT ON (nik) *
    FROM cleared ANTI JOIN history_0 USING (msisdn) ANTI JOIN history_0 AS again USING (nik)
    WHERE submitted_on = DATE '2026-04-08'
    ORDER BY msisdn
), strata_1 AS (
    SELECT stratum, brand, count(*) AS n, sum(count(*)) OVER (PARTITION BY brand) AS brand_n,
           if(brand_n >= 25000, 25000, (brand_n + 4) // 5) AS target
    FROM people_1
    GROUP BY stratum, brand
), quotas_1 AS (
    SELECT stratum, target * n // brand_n + (
               row_number() OVER (PARTITION BY brand ORDER BY target * n % brand_n DESC, stratum)
               <= target - sum(target * n // brand_n) OVER (PARTITION BY brand)
           )::INT AS quota
    FROM strata_1
), history_1 AS (
    FROM history_0
    UNION ALL
    SELECT (SELECT coalesce(max(wave), 0) + 1 FROM stored_sample), submitted_on, msisdn, nik
    FROM people_1 JOIN quotas_1 USING (stratum)
    QUALIFY row_number() OVER (PARTITION BY stratum ORDER BY sha256(nik || '||audit-1')) <= quota
), people_2 AS (
    SELECT DISTINCT ON (nik) *
    FROM cleared ANTI JOIN history_1 USING (msisdn) ANTI JOIN history_1 AS again USING (nik)
    WHERE submitted_on = DATE '2026-04-15'
    ORDER BY msisdn
), strata_2 AS (
    SELECT stratum, brand, count(*) AS n, sum(count(*)) OVER (PARTITION BY brand) AS brand_n,
           if(brand_n >= 25000, 25000, (brand_n + 4) // 5) AS target
    FROM people_2
    GROUP BY stratum, brand
), quotas_2 AS (
    SELECT stratum, target * n // brand_n + (
               row_number() OVER (PARTITION BY brand ORDER BY target * n % brand_n DESC, stratum)
               <= target - sum(target * n // brand_n) OVER (PARTITION BY brand)
           )::INT AS quota
    FROM strata_2
), history_2 AS (
    FROM history_1
    UNION ALL
    SELECT (SELECT coalesce(max(wave), 0) + 2 FROM stored_sample), submitted_on, msisdn, nik
    FROM people_2 JOIN quotas_2 USING (stratum)
    QUALIFY row_number() OVER (PARTITION BY stratum ORDER BY sha256(nik || '||audit-1')) <= quota
)
SELECT h.*, count(DISTINCT return_id) AS n_answers,
       coalesce(bool_or(match_status = 'matched'), false) AS is_matched
FROM history_2 h LEFT JOIN provider_returns r
    ON h.nik = r.nik AND make_timestamp(epoch_us(received_ts))::DATE >= submitted_on
GROUP BY ALL
