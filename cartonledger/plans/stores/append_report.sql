-- uses: write_report
SELECT leader, week_start, product_line,
       CASE dense_rank() OVER (ORDER BY week_start DESC) WHEN 1 THEN 'appended' WHEN 2 THEN 'refused' ELSE 'kept' END
           AS status,
       count(*) AS stored_rows, sum(ca_total) AS ca_total, sum(tx_total) AS tx_total
FROM write_report
GROUP BY leader, week_start, product_line
