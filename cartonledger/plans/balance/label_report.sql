-- uses: allocation_balance
SELECT week_start, leader, product_line, sku, location, measure,
       if(measure = 'sold', 'quantity', concat_ws(' ', location, leader, CASE measure
           WHEN 'sat' THEN 'Sat/周六'
           WHEN 'wed' THEN 'Wed/周三'
           WHEN 'additional' THEN 'Additional/额外分配'
           WHEN 'total' THEN 'Total/总数'
       END)) AS label,
       cartons
FROM allocation_balance UNPIVOT (cartons FOR measure IN (sat, wed, additional, sold, total))
