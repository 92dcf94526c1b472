WITH winners AS (
    SELECT run_id, storefront_id, report_date
    FROM saved_reports JOIN saved_report_validation USING (run_id)
    WHERE verdict = 'ok'
    QUALIFY row_number() OVER (
        PARTITION BY storefront_id, report_date ORDER BY saved_at DESC, run_id DESC
    ) = 1
)
SELECT storefront_id, report_date, period, funnel, metric, rate, run_id
FROM winners JOIN unpivot_report USING (run_id)
