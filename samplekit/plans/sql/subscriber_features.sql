-- Each account's features for the label year.
SELECT period_features.* EXCLUDE (period),
       (DATE '2026-01-01'
           - if(activated_on > DATE '2026-01-01', DATE '2026-01-01', activated_on))::INT
           AS tenure_days,
       device_segment
FROM period_features JOIN subscriber_accounts USING (msisdn)
WHERE period = 'old'
