-- uses: allocation_balance
SELECT week_start, leader, product_line, sku, location, sold FROM allocation_balance
