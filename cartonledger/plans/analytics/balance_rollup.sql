-- uses: allocation_balance
SELECT (4 - grouping(week_start) - grouping(leader) - grouping(location) - grouping(product_line))::INT AS level,
       week_start, leader, location, product_line,
       sum(sat + wed + additional) AS allocated, sum(sold) AS sold, sum(total) AS total,
       count(*) FILTER (total < 0) AS oversold_rows, if(allocated > 0, sum(sold) / allocated, NULL) AS sell_through
FROM allocation_balance
GROUP BY ROLLUP (week_start, leader, location, product_line)
HAVING count(*) > 0
