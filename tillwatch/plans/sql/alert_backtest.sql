WITH wide AS (
    SELECT report_date, Period, COLUMNS('_(Overall|CC|AP|PP)$') FROM report_history_backfill
), mornings AS (
    SELECT report_date, split_part(name, '_', 1) AS funnel, split_part(name, '_', 2) AS metric,
        max(value) FILTER (Period LIKE 'P4%') AS morning_rate,
        max(value) FILTER (Period LIKE 'P3%') AS morning_baseline
    FROM wide UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (report_date, Period))))
    GROUP BY ALL
)
SELECT m.*,
    CASE
        WHEN morning_rate - morning_baseline IS NULL THEN 'no_data'
        WHEN round(morning_rate - morning_baseline, 2) > -1 THEN 'green'
        WHEN round(morning_rate - morning_baseline, 2) > -3 THEN 'yellow' ELSE 'red'
    END AS morning_status,
    rate AS settled_rate, baseline AS settled_baseline,
    coalesce(status, 'no_data') AS settled_status,
    CASE
        WHEN 'no_data' IN (morning_status, settled_status) THEN 'ungraded'
        WHEN morning_status = 'red' THEN if(settled_status = 'red', 'confirmed', 'false_alarm')
        ELSE if(settled_status = 'red', 'missed', 'quiet')
    END AS verdict
FROM mornings m
LEFT JOIN daily_traffic_lights l
    ON (l.first_date, l.funnel, l.metric) = (m.report_date, m.funnel, m.metric)
