SELECT txn_id, order_id, txn_type FROM try_history
