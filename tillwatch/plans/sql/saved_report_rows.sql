SELECT run_id, storefront_id, report_date, n.period, o.* EXCLUDE (run_id, position, Period)
FROM normalize_periods n
JOIN read_report_json o USING (run_id, position)
JOIN saved_reports USING (run_id)
