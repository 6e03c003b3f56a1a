-- uses: align_columns
SELECT added.sheet_id, added.header, added.batch, added.position, ahead.header AS follows
FROM align_columns AS added
LEFT JOIN align_columns AS ahead ON ahead.sheet_id = added.sheet_id AND ahead.position = added.position - 1
WHERE added.col_idx IS NULL
