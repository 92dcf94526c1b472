SELECT txn_id, order_id, amount, prior_max_paid FROM purchase_history WHERE seen_from IS NULL
