SELECT run_id, period, split_part(measure, '_', 1) AS funnel, split_part(measure, '_', 2) AS metric,
    rate
FROM saved_report_rows UNPIVOT INCLUDE NULLS (rate FOR measure IN (COLUMNS('_(Overall|CC|AP|PP)$')))
WHERE period IN ('Last 7d', 'MTD', 'Prev month', 'Yesterday')
    AND run_id IN (SELECT run_id FROM saved_report_validation WHERE verdict = 'ok')
