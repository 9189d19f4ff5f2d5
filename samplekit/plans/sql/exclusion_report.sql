-- What each rule removes on the way from the base to the frame.
WITH lines AS (
    SELECT [nik IS NULL, user_persona IS NULL, province IS NULL, neighborhood_tier IS NULL,
            neighborhood_tier IS NOT NULL AND neighborhood_tier_grouped IS NULL,
            age IS NULL, ses_category IS NULL] AS fails
    FROM base_profile LEFT JOIN valid_identities USING (msisdn)
), rules(step_no, rule_name) AS (
    VALUES (1, 'no_valid_nik'), (2, 'no_persona'), (3, 'no_province'), (4, 'no_tier'),
           (5, 'unknown_tier'), (6, 'no_age'), (7, 'no_ses')
), tests AS (
    SELECT fails, unnest(range(1, 8)) AS step_no FROM lines
)
SELECT rules.step_no, rule_name,
       count(*) FILTER (fails[step_no]) AS n_failing,
       count(*) FILTER (list_position(fails, true) = step_no) AS n_removed,
       count(*) FILTER (fails[step_no] AND list_sum(fails::INT[]) = 1) AS n_only,
       count(*) FILTER (NOT list_contains(fails[1:step_no], true)) AS n_remaining
FROM rules LEFT JOIN tests USING (step_no)
GROUP BY ALL
