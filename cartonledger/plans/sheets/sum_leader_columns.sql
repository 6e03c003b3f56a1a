-- uses: unpivot_allocations
SELECT sheet_id, row_idx, leader, location, batch, sku, count(*) AS "columns", coalesce(sum(qty), 0) AS qty
FROM unpivot_allocations
GROUP BY ALL
