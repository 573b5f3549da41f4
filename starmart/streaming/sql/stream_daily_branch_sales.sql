SELECT branch_name, full_date AS sale_date, count(*) AS invoices, sum(total) AS total_sales
FROM (
    FROM $staged_rows
    WHERE invoice_id IS NOT NULL AND branch_name IS NOT NULL AND full_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY raw_id) = 1
)
GROUP BY ALL
