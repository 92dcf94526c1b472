SELECT txn_id, order_id, is_followup FROM try_history
