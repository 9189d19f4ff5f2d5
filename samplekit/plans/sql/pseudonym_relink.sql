-- The line behind each returned hash, under the pilot's salt.
SELECT line_id, answer.nik, account.msisdn,
       CASE WHEN account.msisdn IS NULL THEN 'unknown_hash'
            WHEN count(wave) > 0 THEN 'linked'
            ELSE 'nik_differs'
       END AS link_status,
       max(wave) AS wave
FROM provider_return_ingest answer
LEFT JOIN subscriber_accounts account ON sha256(account.msisdn || '||pilot-salt') = hash_msisdn
LEFT JOIN stored_sample sent ON sent.msisdn = account.msisdn AND sent.nik = answer.nik
WHERE status = 'ok'
GROUP BY line_id, answer.nik, account.msisdn
