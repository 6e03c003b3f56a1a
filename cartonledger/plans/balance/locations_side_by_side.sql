-- uses: allocation_balance
SELECT leader, week_start, product_line, sku, ca.flavor,
       ca.sat AS ca_sat, ca.wed AS ca_wed, ca.additional AS ca_additional, ca.sold AS ca_sold, ca.total AS ca_total,
       tx.sat AS tx_sat, tx.wed AS tx_wed, tx.additional AS tx_additional, tx.sold AS tx_sold, tx.total AS tx_total
FROM allocation_balance AS ca
JOIN allocation_balance AS tx USING (leader, week_start, product_line, sku)
WHERE ca.location = 'ca' AND tx.location = 'tx'
