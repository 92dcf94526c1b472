SELECT txn_id, order_id, minutes_since_first FROM purchase_history WHERE seen_from IS NULL
