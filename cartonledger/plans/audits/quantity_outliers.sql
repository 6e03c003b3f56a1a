WITH centred AS (
    SELECT line_id, sku, usage_unit, quantity, median(quantity) OVER alike AS median
    FROM sales_orders
    WHERE sku IS NOT NULL AND quantity > 0 AND usage_unit IN ('box', 'carton')
    WINDOW alike AS (PARTITION BY sku, usage_unit)
    QUALIFY count(*) OVER alike >= 20
)
SELECT *, greatest(median(abs(quantity - median)) OVER (PARTITION BY sku, usage_unit), 1) AS spread,
       (quantity - median) / spread AS score
FROM centred
QUALIFY score > 15
