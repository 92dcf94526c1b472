WITH daily AS (
    SELECT first_date, funnel, site_part,
        count(*) FILTER (attempted) AS n, count(*) FILTER (attempted AND success) AS s
    FROM collapse_methods
    LEFT JOIN (SELECT order_id, max(site_part) AS site_part FROM shop_orders GROUP BY ALL)
        USING (order_id)
    WHERE first_date IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT d.*, sum(b.n) AS n0, sum(b.s) AS s0
    FROM daily d
    LEFT JOIN daily b ON b.funnel = d.funnel AND b.site_part IS NOT DISTINCT FROM d.site_part
        AND d.first_date - b.first_date BETWEEN 1 AND 7
    GROUP BY ALL
)
SELECT first_date, funnel, site_part, n AS attempts,
    (20000 * s + n) // nullif(2 * n, 0) / 100 AS rate,
    (20000 * s0 + n0) // nullif(2 * n0, 0) / 100 AS baseline,
    round(rate - baseline, 2) AS delta_pp,
    CASE
        WHEN delta_pp > -1 THEN 'green' WHEN delta_pp > -3 THEN 'yellow'
        WHEN delta_pp <= -3 THEN 'red' ELSE 'no_data'
    END AS status
FROM compared
