-- uses: credited_lines
SELECT week_start, leader, location, count(*) AS lines, sum(pack_size * quantity) AS bars, sum(cartons) AS cartons,
       round_even(bars / 200, 0) + 0 AS cartons_rounded_once, 200 * sum(cartons) - bars AS drift_bars,
       count(*) FILTER (pack_size * quantity <> 0 AND cartons = 0) AS vanished_lines
FROM credited_lines
WHERE usage_unit = 'box' AND cartons IS NOT NULL
GROUP BY week_start, leader, location
