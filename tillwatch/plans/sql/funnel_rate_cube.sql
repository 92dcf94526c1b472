WITH placed AS (
    SELECT o.*, strftime(first_date, '%Y-%m') AS order_month,
        coalesce(
            (SELECT max(site_part)::VARCHAR FROM shop_orders s WHERE s.order_id = o.order_id),
            'unknown'
        ) AS site_part
    FROM order_outcomes o
    WHERE first_date IS NOT NULL
), cells AS (
    SELECT funnel, order_month, site_part, pmt_method,
        bool_or(attempted) AS attempted, bool_or(success) AS success
    FROM placed
    GROUP BY funnel, order_id, CUBE (order_month, site_part, pmt_method)
)
SELECT funnel, coalesce(order_month, 'ALL') AS order_month, coalesce(site_part, 'ALL') AS site_part,
    coalesce(pmt_method, 'ALL') AS pmt_method,
    count(*) FILTER (attempted) AS attempts, count(*) FILTER (attempted AND success) AS successes,
    (20000 * successes + attempts) // nullif(2 * attempts, 0) / 100 AS rate
FROM cells
GROUP BY 1, 2, 3, 4
