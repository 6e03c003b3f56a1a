-- uses: unpivot_allocations
WITH stored AS (
    SELECT week_start, batch, product_line, count(*) AS n, count(DISTINCT sku) AS skus, coalesce(sum(qty), 0) AS qty
    FROM allocations
    GROUP BY ALL
), revised AS (
    SELECT week_start, batch, product_line, count(*) AS n, count(DISTINCT sku) AS skus, coalesce(sum(qty), 0) AS qty
    FROM unpivot_allocations
    GROUP BY ALL
)
SELECT week_start, batch, product_line,
       CASE WHEN revised.n IS NULL THEN 'kept' WHEN stored.n IS NULL THEN 'inserted' ELSE 'replaced' END AS action,
       coalesce(revised.n, stored.n) AS stored_rows, coalesce(revised.skus, stored.skus) AS skus,
       coalesce(revised.qty, stored.qty) AS qty, coalesce(stored.qty, 0) AS qty_before
FROM stored
FULL JOIN revised USING (week_start, batch, product_line)
