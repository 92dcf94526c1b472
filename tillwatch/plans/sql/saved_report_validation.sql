WITH found AS (
    SELECT run_id, list(period) AS periods,
        sum(16 - list_count([*COLUMNS('_(Overall|CC|AP|PP)$')]))::INT AS null_rates
    FROM saved_report_rows
    WHERE period IN ('Last 7d', 'MTD', 'Prev month', 'Yesterday')
    GROUP BY run_id
), checked AS (
    SELECT run_id, null_rates, run_id IN (SELECT run_id FROM readable_reports) AS readable,
        list_filter(
            ['Last 7d', 'MTD', 'Prev month', 'Yesterday'],
            lambda name: list_contains(periods, name) IS NOT TRUE
        ) AS missing
    FROM saved_reports
    LEFT JOIN found USING (run_id)
)
SELECT run_id, if(readable, if(missing = [], 'ok', 'incomplete'), 'unreadable') AS verdict,
    if(readable, coalesce(array_to_string(missing, ','), ''), NULL) AS missing_periods,
    if(missing = [], null_rates, NULL) AS null_rates
FROM checked
