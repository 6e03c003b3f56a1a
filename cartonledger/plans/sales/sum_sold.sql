-- uses: sold_by_leader
SELECT leader, location, sku, sum(sold) AS sold FROM sold_by_leader GROUP BY ALL
