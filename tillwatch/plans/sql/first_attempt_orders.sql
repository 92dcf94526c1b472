SELECT DISTINCT order_id FROM recurring_orders WHERE attempts = 1 AND order_id IS NOT NULL
