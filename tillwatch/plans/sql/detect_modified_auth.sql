SELECT txn_id, order_id, label AS sub_type, stage AS sub_type_final FROM try_history
