SELECT raw_id, invoice_id, branch_name, city
FROM $staged_rows
