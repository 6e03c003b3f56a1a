-- uses: credited_lines
SELECT ordered_at::DATE AS sale_day, leader, location, count(*) AS lines, coalesce(sum(cartons), 0) AS sold
FROM credited_lines
WHERE received_at < sale_day + INTERVAL 3 DAY
GROUP BY ALL
