SELECT txn_id, order_id, amount, first_auth_amount FROM try_history
