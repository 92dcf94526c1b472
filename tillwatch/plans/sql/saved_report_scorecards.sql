WITH cells AS (
    SELECT run_id, storefront_id, report_date, period, metric, printf('%.1f%%', r.rate) AS shown,
        MAP {'TryAuth': 'TRY Auth', 'TryShip': 'TRY Shipping', 'Buy': 'BUY', 'Sub': 'SUB'}[funnel]
            AS title,
        period = 'Yesterday' AS graded, status, trend, printf('%+.1fpp', t.delta_pp) AS delta_text
    FROM unpivot_report r
    JOIN saved_reports USING (run_id)
    JOIN traffic_light USING (run_id, funnel, metric)
    LEFT JOIN trend_flag t USING (run_id, funnel, metric)
)
SELECT run_id, storefront_id, report_date, title AS funnel, period,
    max(shown) FILTER (metric = 'Overall') AS overall, max(shown) FILTER (metric = 'CC') AS cc,
    max(shown) FILTER (metric = 'AP') AS ap, max(shown) FILTER (metric = 'PP') AS pp,
    max(status) FILTER (graded AND metric = 'Overall') AS overall_status,
    max(status) FILTER (graded AND metric = 'CC') AS cc_status,
    max(status) FILTER (graded AND metric = 'AP') AS ap_status,
    max(status) FILTER (graded AND metric = 'PP') AS pp_status,
    max(delta_text) FILTER (graded) AS delta_text, max(trend) FILTER (graded) AS trend
FROM cells
GROUP BY ALL
