SELECT first_date, funnel, n AS order_count, n - tried AS excluded_orders, s AS successes,
    (20000 * s + tried) // nullif(2 * tried, 0) / 100 AS reported_rate,
    (20000 * s + n) // nullif(2 * n, 0) / 100 AS gross_rate
FROM (
    SELECT first_date, funnel, count(*) AS n, count(*) FILTER (attempted) AS tried,
        count(*) FILTER (success) AS s
    FROM collapse_methods
    WHERE funnel <> 'TryAuth' AND first_date IS NOT NULL
    GROUP BY ALL
)
