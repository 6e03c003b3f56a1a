-- uses: allocation_balance order_report
SELECT leader, week_start, product_line, location, row_no, sat, wed, additional, sold, total
FROM allocation_balance
JOIN order_report USING (week_start, product_line, sku)
