-- uses: locations_side_by_side order_report
SELECT leader, week_start, product_line, sku, row_no, s.* EXCLUDE (leader, week_start, product_line, sku)
FROM locations_side_by_side AS s
JOIN order_report USING (week_start, product_line, sku)
