WITH red_days AS (
    SELECT DISTINCT first_date AS report_date
    FROM daily_traffic_lights
    WHERE funnel LIKE 'Try%' AND metric = 'Overall' AND status = 'red'
), counts AS (
    SELECT report_date, c.*
    FROM red_days, LATERAL (
        SELECT measure,
            count(*) FILTER (tried AND age = 0) AS n, count(*) FILTER (hit AND age = 0) AS s,
            count(*) FILTER (tried AND age BETWEEN 1 AND 7) AS n0,
            count(*) FILTER (hit AND age BETWEEN 1 AND 7) AS s0
        FROM (SELECT *, report_date - first_local_date AS age FROM deep_dive_shares)
        GROUP BY measure
    ) c
)
SELECT report_date, measure,
    (20000 * s + n) // nullif(2 * n, 0) / 100 AS rate,
    (20000 * s0 + n0) // nullif(2 * n0, 0) / 100 AS baseline,
    round(rate - baseline, 2) AS delta_pp
FROM counts
