-- uses: credited_grants credited_lines
SELECT entry_id, g.location, g.leader, g.sku, g.cartons AS granted, count(line_id) AS lines,
       coalesce(sum(c.cartons), 0) AS sold, sold >= granted AS used_up
FROM credited_grants AS g
LEFT JOIN credited_lines AS c
    ON c.leader = g.leader AND c.location = g.location AND c.sku = g.sku
    AND ordered_at >= granted_at AND ordered_at < granted_at + INTERVAL 72 HOUR
WHERE granted_at IS NOT NULL AND g.cartons > 0
GROUP BY entry_id, g.location, g.leader, g.sku, g.cartons
