-- Each wave's yield once all answers have arrived.
WITH answered AS (SELECT nik, max(received_ts) AS latest FROM provider_returns GROUP BY nik)
SELECT wave, count(nik) AS n_submitted, count(latest) AS n_answered,
       count(*) FILTER (nik IN (SELECT nik FROM income_labels)) AS n_labelled,
       max(latest) AS last_answer, n_labelled / nullif(n_submitted, 0) AS label_rate,
       5 * n_labelled < 2 * nullif(n_submitted, 0) AS low_yield
FROM (SELECT DISTINCT wave, nik FROM stored_sample) LEFT JOIN answered USING (nik)
GROUP BY wave
