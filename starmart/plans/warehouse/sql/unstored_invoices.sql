-- The first complete row of each invoice that the fact lacks.
SELECT *
FROM $staged_rows
WHERE complete AND invoice_id NOT IN (SELECT invoice_id FROM sales_fact)
QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY raw_id) = 1
