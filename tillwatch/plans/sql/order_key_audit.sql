WITH logged AS (SELECT order_id FROM payment_transactions),
placed AS (SELECT order_id FROM shop_orders),
billed AS (SELECT order_id FROM recurring_orders),
marked AS (SELECT order_id FROM subscription_orders),
problems AS (
    SELECT order_id, 'no_shop_order' AS problem
    FROM ((FROM logged UNION FROM billed) EXCEPT FROM placed)
    UNION ALL
    SELECT order_id, 'no_transaction' FROM ((FROM placed UNION FROM billed) EXCEPT FROM logged)
    UNION ALL
    SELECT order_id, 'site_part_conflict' FROM shop_orders
    GROUP BY order_id HAVING count(DISTINCT site_part) > 1
    UNION ALL
    SELECT order_id, 'marked_not_recurring' FROM (FROM marked EXCEPT FROM billed)
    UNION ALL
    SELECT order_id, 'recurring_not_marked'
    FROM ((FROM billed INTERSECT FROM placed) EXCEPT FROM marked)
    UNION ALL
    SELECT order_id, 'no_first_attempt' FROM (FROM billed EXCEPT FROM first_attempt_orders)
)
SELECT * FROM problems WHERE order_id IS NOT NULL
