-- Each label's usage over the person's lines in the label's own year.
SELECT label.nik, tax_year, annual_income, count(DISTINCT holder.msisdn) AS n_lines,
       count(DISTINCT month_start) AS active_months, coalesce(sum(charge), 0)::BIGINT AS spend,
       coalesce(sum(amount) FILTER (event_type = 'topup'), 0)::BIGINT AS topup_amount,
       coalesce(sum(volume_kb), 0)::BIGINT AS data_kb,
       spend / nullif(active_months, 0) AS spend_per_month
FROM income_labels label
LEFT JOIN valid_identities holder USING (nik)
LEFT JOIN unique_events e ON e.msisdn = holder.msisdn AND year(event_day) = tax_year
GROUP BY label.nik, tax_year, annual_income
