SELECT raw_id, invoice_id, quantity, tax, total, cogs, gross_income, gross_margin_percentage
FROM $staged_rows
