SELECT run_id, funnel, metric, y.rate, w.rate AS baseline, round(y.rate - w.rate, 2) + 0 AS delta_pp
FROM unpivot_report y JOIN unpivot_report w USING (run_id, funnel, metric)
WHERE y.period = 'Yesterday' AND w.period = 'Last 7d'
