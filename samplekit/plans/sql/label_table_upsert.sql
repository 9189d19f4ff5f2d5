-- The labels after all of the provider's files are applied.
WITH records AS (
    SELECT nik, tax_year, annual_income, received_ts, NULL AS line_id FROM income_labels
    UNION ALL
    SELECT nik, tax_year, annual_income, received_ts, line_id
    FROM provider_return_ingest JOIN provider_lines USING (line_id)
    WHERE status = 'ok'
)
SELECT nik, tax_year, annual_income, received_ts,
       CASE WHEN line_id IS NULL THEN 'kept'
            WHEN bool_or(line_id IS NULL) OVER label THEN 'updated'
            ELSE 'inserted'
       END AS outcome
FROM records
WINDOW label AS (PARTITION BY nik, tax_year)
QUALIFY row_number() OVER (label ORDER BY received_ts DESC, line_id DESC NULLS LAST) = 1
    AND annual_income > 0
