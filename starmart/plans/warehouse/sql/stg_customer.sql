SELECT raw_id, invoice_id, customer_type, gender, rating
FROM $staged_rows
