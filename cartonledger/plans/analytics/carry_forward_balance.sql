-- uses: net_positions
WITH histories AS (
    SELECT week_start, leader, location, sku, remaining,
           list(remaining) OVER (PARTITION BY leader, location, sku ORDER BY week_start) AS so_far
    FROM net_positions
), carried AS (
    SELECT *, list_reduce([0::DOUBLE] || so_far[:-2], lambda stock, change: greatest(stock + change, 0)) AS carried_in
    FROM histories
)
SELECT * EXCLUDE (so_far), greatest(carried_in + remaining, 0) AS carried_out,
       carried_out - (carried_in + remaining) AS uncovered, list_sum(so_far) AS running_total
FROM carried
