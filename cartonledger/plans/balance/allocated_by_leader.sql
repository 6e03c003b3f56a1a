-- uses: reported_cells
SELECT week_start, leader, product_line, sku, location,
       coalesce(sum(qty) FILTER (batch = 'sat'), 0) AS sat,
       coalesce(sum(qty) FILTER (batch = 'wed'), 0) AS wed
FROM reported_cells
JOIN leaders USING (leader)
GROUP BY ALL
