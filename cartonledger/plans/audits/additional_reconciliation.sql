-- uses: coerce_numeric listed_skus
SELECT week_start, location,
       CASE
           WHEN raw_value IS NULL OR regexp_full_match(raw_value, '[ \t-\r]*') THEN 'blank'
           WHEN cartons IS NULL THEN 'not_a_number'
           WHEN leader IS NULL THEN 'not_a_leader'
           WHEN listed IS NULL THEN 'unlisted_sku'
           ELSE 'counted'
       END AS outcome,
       count(*) AS cells, coalesce(sum(cartons), 0) AS cartons
FROM additional
JOIN coerce_numeric USING (entry_id)
LEFT JOIN leaders ON lower(manager) = leader
LEFT JOIN listed_skus USING (week_start, sku)
GROUP BY ALL
