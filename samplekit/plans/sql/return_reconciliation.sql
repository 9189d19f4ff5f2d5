-- Each person's submission against the provider's answers.
SELECT nik, min(submitted_on) AS first_submitted,
       make_timestamp(epoch_us(min(received_ts)))::DATE AS first_answered,
       (first_answered - first_submitted)::INT AS turnaround_days,
       count(DISTINCT return_id) AS n_answers,
       CASE WHEN count(wave) = 0 THEN 'unsolicited'
            WHEN n_answers = 0 THEN 'unanswered'
            WHEN bool_or(match_status = 'matched') THEN 'matched'
            ELSE 'not_matched'
       END AS outcome
FROM (SELECT * FROM stored_sample UNION ALL BY NAME SELECT * FROM provider_returns)
WHERE nik IS NOT NULL
GROUP BY nik
