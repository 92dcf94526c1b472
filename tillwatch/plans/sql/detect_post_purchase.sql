SELECT txn_id, order_id, label AS sub_type, stage AS capture_type
FROM purchase_history
WHERE seen_from IS NULL
