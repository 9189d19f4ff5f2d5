-- Frame, submitted and labelled lines at four depths.
WITH lines AS (
    SELECT *, msisdn IN (SELECT msisdn FROM stored_sample) AS submitted,
           nik IN (SELECT nik FROM income_labels) AS labelled, unnest([0, 1, 2, 3]) AS depth
    FROM sampling_frame
), counts AS (
    SELECT depth, if(depth > 0, brand, NULL) AS brand, if(depth > 1, province, NULL) AS province,
           if(depth > 2, ses_category, NULL) AS ses_category, count(*) AS n_frame,
           count(*) FILTER (submitted) AS n_submitted,
           count(*) FILTER (submitted AND labelled) AS n_labelled
    FROM lines
    GROUP BY ALL
)
SELECT *, if(n_submitted = 0, 'unsampled', if(n_labelled = 0, 'unlabelled', 'covered')) AS coverage
FROM counts
