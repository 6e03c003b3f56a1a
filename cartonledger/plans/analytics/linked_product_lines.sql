-- uses: order_report
WITH RECURSIVE links AS (
    SELECT week_start, sku, own.product_line, other.product_line AS neighbour
    FROM order_report AS own
    JOIN order_report AS other USING (week_start, sku)
), reach AS (
    SELECT DISTINCT week_start, product_line, neighbour FROM links
    UNION
    SELECT reach.week_start, reach.product_line, links.neighbour
    FROM reach
    JOIN links ON links.week_start = reach.week_start AND links.product_line = reach.neighbour
)
SELECT *
FROM (SELECT week_start, product_line, min(neighbour) AS family, count(*) AS family_lines FROM reach GROUP BY ALL)
JOIN (
    SELECT week_start, product_line, count(DISTINCT sku) FILTER (neighbour <> product_line) AS shared_skus
    FROM links
    GROUP BY ALL
) USING (week_start, product_line)
