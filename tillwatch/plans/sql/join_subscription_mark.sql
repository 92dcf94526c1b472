SELECT * EXCLUDE (order_type) FROM resolve_order_type
