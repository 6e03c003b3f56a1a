-- uses: reported_cells
SELECT DISTINCT week_start, sku, true AS listed FROM reported_cells
