SELECT CASE WHEN f.invoice_id IS NULL THEN r.full_date ELSE d.full_date END AS full_date,
       CASE WHEN f.invoice_id IS NULL THEN 'raw_only'
            WHEN r.invoice_id IS NULL THEN 'fact_only'
            WHEN r.total IS NOT DISTINCT FROM f.total THEN 'matched'
            ELSE 'total_differs' END AS status,
       count(*) AS invoices, sum(r.total) AS raw_total, sum(f.total) AS fact_total
FROM $first_rows r
FULL JOIN sales_fact f ON r.invoice_id = f.invoice_id
LEFT JOIN date_dim d USING (date_id)
GROUP BY ALL
