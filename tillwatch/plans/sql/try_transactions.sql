SELECT txn_id, order_id, txn_time, txn_type, amount, pmt_method, succeeded, fraud_flag, stage,
    is_followup, first_date, first_local_date
FROM try_history
