SELECT txn_id, order_id, gateway_order_type, mark, order_type
FROM typed_receipts
LEFT JOIN subscription_orders USING (order_id)
