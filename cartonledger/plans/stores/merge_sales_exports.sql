SELECT DISTINCT ON (line_id) *
FROM sales_orders
ORDER BY received_at DESC, quantity DESC NULLS LAST, week_start DESC, sku DESC NULLS LAST, item_name DESC NULLS LAST,
         sales_person DESC NULLS LAST, warehouse DESC NULLS LAST, usage_unit DESC NULLS LAST,
         ordered_at DESC NULLS LAST
