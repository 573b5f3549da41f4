WITH latest AS (
    SELECT invoice_id, quantity, tax, total, cogs, gross_income, gross_margin_percentage, rating
    FROM $staged_rows
    WHERE complete
    QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY raw_id DESC) = 1
), kept AS (
    SELECT invoice_id, quantity, tax, total, cogs, gross_income, gross_margin_percentage, rating FROM sales_fact
), changed AS (
    FROM latest EXCEPT FROM kept
)
SELECT *, CASE WHEN invoice_id IN (SELECT invoice_id FROM kept) THEN 'updated' ELSE 'inserted' END AS change_kind
FROM changed
UNION ALL
SELECT *, 'unchanged' FROM kept ANTI JOIN changed USING (invoice_id)
