-- Rows and numbers per identity table and prefix.
SELECT source_table, left(msisdn, 5) AS prefix, brand,
       brand IS NOT DISTINCT FROM table_brand AS accepted,
       count(*) AS n_rows, count(DISTINCT msisdn) AS n_lines,
       count(DISTINCT msisdn) FILTER (n_tables = 2) AS n_lines_in_both
FROM (SELECT *, count(DISTINCT source_table) OVER (PARTITION BY msisdn) AS n_tables
      FROM identity_rows)
GROUP BY ALL
