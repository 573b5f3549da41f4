SELECT full_date, count(*) AS invoices, count(*) FILTER (added) AS added_invoices, sum(total) AS total_sales
FROM (
    SELECT full_date, total, false AS added FROM sales_fact JOIN date_dim USING (date_id) WHERE full_date IS NOT NULL
    UNION ALL
    SELECT full_date, total, true FROM $unstored_invoices
)
GROUP BY full_date
