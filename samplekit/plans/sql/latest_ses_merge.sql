-- Each line's latest class and its history of changes.
WITH months AS (
    SELECT msisdn, partition_month, min(cat) AS class,
           lag(min(cat)) OVER (PARTITION BY msisdn ORDER BY partition_month) AS class_before
    FROM subscriber_ses
    WHERE msisdn IS NOT NULL AND cat IS NOT NULL
    GROUP BY msisdn, partition_month
)
SELECT msisdn, arg_max(class, partition_month) AS ses_category,
       arg_max(class_before, partition_month) FILTER (class <> class_before) AS previous_category,
       min(partition_month) AS first_month, max(partition_month) AS last_month,
       count(*) FILTER (class <> class_before) AS n_changes
FROM months
GROUP BY msisdn
