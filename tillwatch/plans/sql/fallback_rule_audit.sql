WITH blind AS (
    SELECT txn_id, order_id, txn_time, txn_type, amount, is_successful, token, pmt_method
    FROM payment_transactions
    JOIN classify_payment_method USING (txn_id)
    WHERE amount > 0 AND txn_type IN (0, 7)
), receipts AS (
    SELECT * FROM blind WHERE txn_type = 0 AND txn_time IS NOT NULL
), guesses AS (
    SELECT 'try_stage' AS rule, txn_id, token, pmt_method,
        CASE
            WHEN txn_type = 0 THEN if(amount < 10, 'CAPTURE_SHIPPING', 'CAPTURE_FOLLOW_UP')
            WHEN pmt_method = 'PayPal'
                AND bool_or(txn_type = 7 AND NOT is_successful) OVER earlier
                AND amount < first_value(if(txn_type = 7, amount, NULL) IGNORE NULLS) OVER earlier
                THEN 'AUTH_MODIFIED'
            ELSE 'AUTH_ORIGINAL'
        END AS guess
    FROM blind
    WINDOW earlier AS (
        PARTITION BY order_id ORDER BY txn_time NULLS FIRST, txn_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
    QUALIFY bool_or(txn_type = 7) OVER (PARTITION BY order_id)
    UNION ALL
    SELECT 'purchase_stage', txn_id, token, pmt_method,
        if(
            if(
                pmt_method = 'PayPal',
                txn_time >= min(txn_time) OVER earlier + INTERVAL 21 MINUTE,
                amount > max(amount) FILTER (is_successful) OVER earlier
            ),
            'CAPTURE_POST_PURCHASE', 'CAPTURE_FULL'
        )
    FROM receipts
    WINDOW earlier AS (
        PARTITION BY order_id ORDER BY txn_time, txn_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
    UNION ALL
    SELECT 'order_type', txn_id, token, pmt_method,
        if(order_id IN (SELECT order_id FROM subscription_orders), 'SUB', 'BUY')
    FROM receipts
)
SELECT rule, pmt_method, guess,
    if(rule = 'order_type', gateway_order_type, gateway_sub_type) AS label,
    count(DISTINCT txn_id) AS txn_count,
    (20000 * txn_count + sum(txn_count) OVER alike) // (2 * sum(txn_count) OVER alike) / 100
        AS share_pct
FROM guesses
JOIN gateway_report USING (token)
WHERE label IS NOT NULL
GROUP BY rule, pmt_method, guess, label
WINDOW alike AS (PARTITION BY rule, pmt_method, guess)
