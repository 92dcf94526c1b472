SELECT txn_id, order_id, coalesce(gateway_sub_type, 'CAPTURE_FULL') AS sub_type FROM typed_receipts
