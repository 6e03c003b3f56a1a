-- uses: read_order_lines dedupe_roster
-- levenshtein counts bytes, so each pair is first respelt with one ASCII character per code point.
WITH missed AS (
    SELECT sales_person, count(*) AS lines, coalesce(sum(cartons), 0) AS cartons,
           regexp_extract_all(lower(trim(sales_person, ' ')), '(?s).') AS typed
    FROM read_order_lines
    WHERE sales_person IS NOT NULL AND matched_name IS NULL
    GROUP BY sales_person
), pairs AS (
    SELECT *, list_distinct(typed || listed) AS alphabet
    FROM missed
    JOIN (SELECT *, regexp_extract_all(lower(trim(sales, ' ')), '(?s).') AS listed FROM dedupe_roster)
        ON abs(len(typed) - len(listed)) <= 2
), nearest AS (
    SELECT DISTINCT ON (sales_person) sales_person, sales, team, levenshtein(
        coalesce(array_to_string([chr(list_position(alphabet, letter)) FOR letter IN typed], ''), ''),
        coalesce(array_to_string([chr(list_position(alphabet, letter)) FOR letter IN listed], ''), '')
    )::INT AS distance
    FROM pairs
    WHERE distance <= 2
    ORDER BY distance, ord
)
SELECT sales_person, lines, cartons, sales AS suggested_name, lower(team) AS suggested_team, distance
FROM missed
LEFT JOIN nearest USING (sales_person)
