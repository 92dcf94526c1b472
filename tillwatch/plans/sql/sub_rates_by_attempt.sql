WITH charged AS (
    SELECT order_id, bool_or(succeeded) AS paid, max(attempts) AS billing_attempts,
        bool_or(attempts = 1) IS TRUE AS in_report
    FROM purchase_transactions
    LEFT JOIN recurring_orders USING (order_id)
    WHERE order_type = 'SUB' AND stage = 'CAPTURE_FULL' AND order_id IS NOT NULL
    GROUP BY order_id
)
SELECT billing_attempts, in_report, count(*) AS order_count, count(*) FILTER (paid) AS paid_orders,
    (20000 * paid_orders + order_count) // nullif(2 * order_count, 0) / 100 AS rate
FROM charged
GROUP BY 1, 2
