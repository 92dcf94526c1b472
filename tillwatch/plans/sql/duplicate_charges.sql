SELECT txn_id, order_id, amount, lag(txn_id) OVER same_charge AS previous_txn_id,
    (epoch_us(txn_time) - epoch_us(lag(txn_time) OVER same_charge)) / 1e6 AS gap_seconds,
    (token = lag(token) OVER same_charge) IS TRUE AS same_token
FROM payment_attempts
WHERE txn_type = 0 AND succeeded
WINDOW same_charge AS (PARTITION BY order_id, amount ORDER BY txn_time, txn_id)
QUALIFY gap_seconds <= 60
