SELECT report_date, d_start AS first_day, report_date AS last_day
FROM comparison_periods
WHERE sort_order = 1
