SELECT raw_id, invoice_id, product_line, unit_price
FROM $staged_rows
