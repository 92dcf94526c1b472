SELECT * FROM resolve_order_type WHERE order_type IN ('BUY', 'SUB')
