-- The first staged row of each invoice, complete or not.
SELECT *
FROM $staged_rows
WHERE invoice_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY raw_id) = 1
