SELECT txn_id, order_id, txn_type, amount, txn_time + INTERVAL 20 MINUTE AS deadline
FROM logged_attempts f
WHERE NOT is_successful AND NOT EXISTS (
    SELECT 1 FROM logged_attempts s
    WHERE s.is_successful AND s.order_id = f.order_id AND s.txn_type = f.txn_type
        AND s.txn_time BETWEEN f.txn_time AND f.txn_time + INTERVAL 20 MINUTE
)
