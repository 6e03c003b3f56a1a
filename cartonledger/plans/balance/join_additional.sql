-- uses: allocation_balance
SELECT week_start, leader, product_line, sku, location, additional FROM allocation_balance
