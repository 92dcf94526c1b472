WITH dated AS (
    SELECT o.first_date, first_local_date, success
    FROM collapse_methods o
    JOIN try_order_diagnosis d ON o.order_id IS NOT DISTINCT FROM d.order_id
    WHERE funnel = 'TryAuth' AND attempted AND o.first_date IS NOT NULL
), by_utc AS (
    SELECT first_date AS report_date, count(*) AS n, count(*) FILTER (success) AS s,
        count(*) FILTER (first_date <> first_local_date) AS moved
    FROM dated
    GROUP BY ALL
), by_local AS (
    SELECT first_local_date AS report_date, count(*) AS n, count(*) FILTER (success) AS s
    FROM dated
    GROUP BY ALL
)
SELECT report_date,
    coalesce(u.n, 0) AS utc_orders, (20000 * u.s + u.n) // nullif(2 * u.n, 0) / 100 AS utc_rate,
    coalesce(l.n, 0) AS local_orders, (20000 * l.s + l.n) // nullif(2 * l.n, 0) / 100 AS local_rate,
    coalesce(moved, 0) AS moved_orders
FROM by_utc u
FULL JOIN by_local l USING (report_date)
