SELECT raw_id, invoice_id, payment_method
FROM $staged_rows
