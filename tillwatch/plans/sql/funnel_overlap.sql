WITH memberships AS (
    SELECT order_id, funnel, first_date, bool_or(success) AS paid,
        list_position(['TryAuth', 'TryShip', 'Buy', 'Sub'], funnel) AS place
    FROM order_outcomes
    WHERE order_id IS NOT NULL
    GROUP BY ALL
), by_order AS (
    SELECT date_trunc('week', min(first_date))::DATE AS week_start,
        string_agg(funnel, '+' ORDER BY place) AS funnels, bool_and(paid) AS paid
    FROM memberships
    GROUP BY order_id
)
SELECT week_start, funnels, count(*) AS order_count, count(*) FILTER (paid) AS all_successful
FROM by_order
GROUP BY ALL
