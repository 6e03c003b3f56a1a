-- uses: additional_by_leader
SELECT leader, location, sku, sum(additional) AS additional FROM additional_by_leader GROUP BY ALL
