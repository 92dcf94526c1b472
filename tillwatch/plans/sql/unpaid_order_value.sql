WITH unpaid AS (
    SELECT order_id, min(txn_time)::DATE AS order_date,
        first(amount ORDER BY txn_time, txn_id) AS worth,
        last(pmt_method ORDER BY txn_time, txn_id) AS pmt_method,
        last(
            if(succeeded IS NULL, 'unknown', if(fraud_flag, 'fraud', 'payment'))
            ORDER BY txn_time, txn_id
        ) AS cause
    FROM payment_attempts
    GROUP BY order_id
    HAVING bool_or(succeeded) IS NOT TRUE
)
SELECT order_date, pmt_method, cause, count(*) AS unpaid_orders,
    sum(worth)::DECIMAL(28, 2) AS lost_amount,
    first(order_id ORDER BY worth DESC, order_id) AS largest_order_id
FROM unpaid
GROUP BY ALL
