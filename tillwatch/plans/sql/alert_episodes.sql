WITH alerts AS (
    SELECT *, lag(first_date) OVER (PARTITION BY funnel, metric ORDER BY first_date) AS day_before
    FROM daily_traffic_lights
    WHERE status IN ('red', 'yellow')
), episodes AS (
    SELECT *,
        max(first_date) FILTER (day_before IS DISTINCT FROM first_date - 1)
            OVER (PARTITION BY funnel, metric ORDER BY first_date) AS start_date
    FROM alerts
)
SELECT funnel, metric, start_date, max(first_date) AS end_date, count(*)::INT AS day_count,
    (count(*) FILTER (status = 'red'))::INT AS red_days, min(delta_pp) AS worst_delta_pp,
    first(first_date ORDER BY delta_pp, first_date) AS worst_date, sum(attempts)::BIGINT AS attempts
FROM episodes
GROUP BY ALL
