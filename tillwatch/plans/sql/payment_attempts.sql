SELECT t.txn_id, t.order_id, t.txn_time, t.txn_type, t.amount, token, pmt_method, succeeded,
    fraud_flag,
    row_number() OVER (PARTITION BY t.order_id, t.txn_type ORDER BY t.txn_time, t.txn_id)
        AS attempt_no
FROM payment_transactions t
JOIN (
    SELECT txn_id, pmt_method, bool_or(succeeded) AS succeeded, bool_or(fraud_flag) AS fraud_flag
    FROM classified_transactions
    GROUP BY ALL
) USING (txn_id)
WHERE txn_type IN (0, 7) AND amount > 0 AND order_id IS NOT NULL AND txn_time IS NOT NULL
