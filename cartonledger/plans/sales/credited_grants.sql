-- uses: filter_manager coerce_numeric
SELECT * FROM filter_manager JOIN coerce_numeric USING (entry_id) WHERE sku IS NOT NULL
