SELECT txn_id, order_id, txn_time, first_date FROM try_history
