SELECT txn_id, order_id, txn_time, amount, pmt_method, succeeded, fraud_flag, order_type, stage,
    first_date
FROM purchase_history
WHERE seen_from IS NULL
