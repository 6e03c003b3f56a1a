-- uses: allocation_balance
SELECT week_start, leader, product_line, sku, location, total FROM allocation_balance
