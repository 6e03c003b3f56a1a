-- uses: match_text extract_pack_size
-- Every order line with its team, its location and its cartons.
WITH first_names AS (
    SELECT DISTINCT ON (sales_person) sales_person, matched_name, team FROM match_text ORDER BY ord
), joined AS (
    SELECT sales_orders.*, pack_size, matched_name, if(matched_name IS NULL, 'unknown', team) AS team,
           round_even(pack_size * quantity / 200, 0) AS rounded
    FROM sales_orders
    LEFT JOIN extract_pack_size USING (item_name)
    LEFT JOIN first_names USING (sales_person)
)
SELECT * EXCLUDE (rounded),
       CASE WHEN lower(warehouse) LIKE 'ca%' THEN 'ca' WHEN lower(warehouse) LIKE 'tx%' THEN 'tx' END AS location,
       CASE usage_unit WHEN 'box' THEN TRY_CAST(rounded AS BIGINT)::DOUBLE WHEN 'carton' THEN quantity END AS cartons
FROM joined
