SELECT DISTINCT order_id, 'SUB' AS mark
FROM shop_orders
WHERE site_part IN (10, 12) AND order_id IS NOT NULL
