WITH charges AS (
    SELECT txn_id, order_id, amount, first_date, order_type, pmt_method,
        bool_or(stage = 'CAPTURE_FULL' AND succeeded) AS paid,
        bool_or(stage = 'CAPTURE_POST_PURCHASE') AS addon,
        bool_or(stage = 'CAPTURE_POST_PURCHASE' AND succeeded) AS addon_paid
    FROM purchase_transactions
    WHERE order_id IS NOT NULL
    GROUP BY ALL
)
SELECT first_date, order_type, pmt_method,
    count(DISTINCT order_id) FILTER (paid) AS paid_orders,
    count(DISTINCT order_id) FILTER (addon) AS addon_orders,
    count(DISTINCT order_id) FILTER (addon_paid) AS addon_paid_orders,
    coalesce(sum(amount) FILTER (addon_paid), 0)::DECIMAL(28, 2) AS addon_amount
FROM charges
GROUP BY ALL
