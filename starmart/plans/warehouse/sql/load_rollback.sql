WITH chosen_invoices AS (
    FROM $staged_rows
    WHERE complete AND invoice_id NOT IN (SELECT invoice_id FROM sales_fact)
      AND NOT (loaded_at >= '2024-08-01' AND loaded_at < '2024-08-08')
    QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY raw_id) = 1
)
SELECT *, false AS is_replaced FROM sales_fact
UNION ALL
SELECT facts.*, chosen_invoices.raw_id <> merged.raw_id
FROM $invoice_facts facts JOIN chosen_invoices USING (invoice_id) JOIN $unstored_invoices merged USING (invoice_id)
