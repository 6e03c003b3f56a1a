-- uses: typed_numbers
SELECT entry_id, location, raw_value, number AS cartons
FROM (
    SELECT entry_id, 'ca' AS location, ca_allo AS raw_value FROM additional
    UNION ALL SELECT entry_id, 'tx', tx_allo FROM additional
)
LEFT JOIN typed_numbers USING (raw_value)
