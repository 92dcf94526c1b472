SELECT order_id, attempts FROM recurring_orders
