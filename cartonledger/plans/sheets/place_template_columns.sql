-- uses: complete_template
SELECT sheet_id, position, header FROM complete_template WHERE col_idx IS NULL
