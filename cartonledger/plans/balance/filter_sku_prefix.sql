SELECT * FROM allocations WHERE sku LIKE 'B%' OR sku LIKE 'C%'
