SELECT txn_id, order_id, txn_time, first_local_date FROM try_history
