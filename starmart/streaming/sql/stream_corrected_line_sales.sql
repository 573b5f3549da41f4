SELECT product_line, count(*) AS invoices, sum(quantity)::BIGINT AS units, sum(total) AS total_sales
FROM (
    FROM $staged_rows
    WHERE invoice_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY raw_id DESC) = 1
)
GROUP BY product_line
