SELECT DISTINCT * EXCLUDE (received_at) FROM sales_orders
