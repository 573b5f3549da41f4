-- The facts that merging the raw table into the stored warehouse adds.
WITH chosen_invoices AS (FROM $unstored_invoices)
FROM $invoice_facts
