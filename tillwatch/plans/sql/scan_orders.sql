SELECT order_id, site_part FROM shop_orders
