-- uses: sold_by_leader
WITH ranked AS (
    SELECT *, row_number() OVER best_first AS rank, sum(sold) OVER best_first AS so_far,
           sum(sold) OVER (PARTITION BY location) AS overall
    FROM (SELECT location, sku, sum(sold) AS sold FROM sold_by_leader GROUP BY ALL)
    WHERE sold > 0
    WINDOW best_first AS (PARTITION BY location ORDER BY sold DESC, sku)
)
SELECT location, sku, sold, rank, so_far / overall AS cumulative_share,
       CASE WHEN (so_far - sold) * 5 < overall * 4 THEN 'A' WHEN (so_far - sold) * 20 < overall * 19 THEN 'B' ELSE 'C'
       END AS abc_class
FROM ranked
