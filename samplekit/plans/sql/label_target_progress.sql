-- Each brand's labelled people against its target.
SELECT brand, count(DISTINCT sent.nik) AS n_submitted, count(DISTINCT label.nik) AS n_labelled,
       greatest(25000 - n_labelled, 0) AS n_lacking,
       ceil(n_lacking * n_submitted / nullif(n_labelled, 0))::BIGINT AS n_to_submit
FROM stored_sample sent LEFT JOIN income_labels label ON label.nik = sent.nik
WHERE sent.nik IS NOT NULL
GROUP BY brand
