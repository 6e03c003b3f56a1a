-- uses: select_sheets form_balance
SELECT folder, week_start, leader, product_line, leader || 'Sum.xlsx' AS file_name,
       (row_number() OVER (PARTITION BY folder, week_start, leader ORDER BY sheet_idx))::INT AS sheet_no,
       'sku|flavor/口味|' || array_to_string([
           format('{0} Sat/周六|{0} Wed/周三|{0} Additional/额外分配|quantity|{0} Total/总数', block || ' ' || leader)
           FOR block IN ['ca', 'tx']
       ], '||') AS header,
       count(DISTINCT sku) AS data_rows, min(sku) AS first_sku, max(sku) AS last_sku,
       coalesce(sum(total) FILTER (location = 'ca'), 0) AS ca_total,
       coalesce(sum(total) FILTER (location = 'tx'), 0) AS tx_total
FROM (SELECT * FROM select_sheets, leaders)
LEFT JOIN form_balance USING (folder, week_start, leader, product_line)
GROUP BY folder, week_start, leader, product_line, sheet_idx
