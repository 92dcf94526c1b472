SELECT txn_id, order_id, prior_failed_auth FROM try_history
