-- uses: filter_sku_prefix
SELECT week_start, product_line, sku, leader, location,
       if(s.batch <> w.batch, 'both', coalesce(s.batch, w.batch)) AS found_in,
       s.flavor AS flavor_sat, s.qty AS qty_sat, w.flavor AS flavor_wed, w.qty AS qty_wed
FROM (SELECT * FROM filter_sku_prefix WHERE batch = 'sat') AS s
FULL JOIN (SELECT * FROM filter_sku_prefix WHERE batch = 'wed') AS w
    USING (week_start, product_line, sku, leader, location)
