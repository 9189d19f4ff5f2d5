-- The issues of each sampled line.
WITH sent AS (
    SELECT wave, msisdn, min(submitted_on) AS submitted_on, list(nik) AS niks,
           list(age_bin) AS age_bins
    FROM stored_sample
    GROUP BY ALL
), tests AS (
    SELECT wave, sent.msisdn, submitted_on,
           unnest(['no_account', 'restricted', 'inactive', 'minor', 'no_valid_nik', 'nik_changed'])
               AS issue,
           unnest([account.msisdn IS NULL,
                   account.msisdn IS NOT NULL AND coalesce(sharing_restricted, true),
                   account.msisdn IS NOT NULL AND coalesce(line_status <> 'active', true),
                   age < 18 OR list_contains(age_bins, '<18'),
                   nik IS NULL,
                   NOT list_contains(niks, nik)]) AS applies
    FROM sent
    LEFT JOIN subscriber_accounts account ON account.msisdn = sent.msisdn
    LEFT JOIN valid_identities holder ON holder.msisdn = sent.msisdn
    LEFT JOIN base_profile person ON person.msisdn = sent.msisdn
)
SELECT wave, msisdn, issue, submitted_on FROM tests WHERE applies
