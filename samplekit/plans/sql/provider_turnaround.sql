-- The people of each wave by the days until their first answer.
WITH people AS (
    SELECT DISTINCT ON (nik) wave, turnaround_days
    FROM stored_sample JOIN return_reconciliation USING (nik)
    ORDER BY submitted_on, wave
), days AS (
    SELECT wave, turnaround_days AS days_waited, count(*) AS n_answered,
           (SELECT count(*) FROM people other
            WHERE other.wave = own.wave AND other.turnaround_days <= own.turnaround_days)
               AS n_answered_so_far,
           (SELECT count(*) FROM people other WHERE other.wave = own.wave) AS n_submitted
    FROM people own
    WHERE turnaround_days IS NOT NULL
    GROUP BY wave, turnaround_days
)
SELECT *, n_answered_so_far / n_submitted AS answered_share FROM days
