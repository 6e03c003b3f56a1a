-- uses: read_order_lines listed_skus
SELECT week_start,
       CASE
           WHEN sku IS NULL THEN 'no_sku'
           WHEN matched_name IS NULL THEN 'no_roster_match'
           WHEN leader IS NULL THEN 'not_a_leader'
           WHEN location IS NULL THEN 'other_warehouse'
           WHEN usage_unit IS NULL OR usage_unit NOT IN ('box', 'carton') THEN 'other_unit'
           WHEN cartons IS NULL THEN 'no_cartons'
           WHEN listed IS NULL THEN 'unlisted_sku'
           ELSE 'counted'
       END AS outcome,
       count(*) AS lines, coalesce(sum(cartons), 0) AS cartons
FROM read_order_lines
LEFT JOIN leaders ON team = leader
LEFT JOIN listed_skus USING (week_start, sku)
GROUP BY ALL
