SELECT run_id, unnest(string_split(missing_periods, ',')) AS period
FROM saved_report_validation
WHERE verdict = 'incomplete'
