-- uses: unpivot_allocations
WITH cells AS (
    SELECT sheet_id, row_idx, col_idx, sku, raw_value, qty,
           count(*) AS claims, string_agg(leader, ',' ORDER BY leader) AS claimed_by
    FROM unpivot_allocations
    GROUP BY ALL
)
SELECT sheet_id, row_idx, col_idx, fault, sku, raw_value, claimed_by
FROM (
    SELECT *, 'not_a_number' AS fault FROM cells WHERE qty IS NULL AND regexp_matches(raw_value, '[^ \t-\r]')
    UNION ALL SELECT *, 'negative' FROM cells WHERE qty < 0
    UNION ALL SELECT *, 'fractional' FROM cells WHERE qty <> floor(qty)
    UNION ALL SELECT *, 'claimed_twice' FROM cells WHERE qty <> 0 AND claims >= 2
)
