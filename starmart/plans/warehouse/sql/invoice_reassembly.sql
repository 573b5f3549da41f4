WITH staged AS (
    FROM $staged_rows
), sources AS (
    SELECT invoice_id,
           min(raw_id) FILTER (branch_name IS NOT NULL AND city IS NOT NULL) AS branch_row,
           min(raw_id) FILTER (customer_type IS NOT NULL) AS customer_row,
           min(raw_id) FILTER (product_line IS NOT NULL) AS product_row,
           min(raw_id) FILTER (full_date IS NOT NULL) AS date_row,
           min(raw_id) FILTER (sale_time IS NOT NULL) AS time_row,
           min(raw_id) FILTER (payment_method IS NOT NULL) AS payment_row,
           min(raw_id) AS sales_row
    FROM staged
    WHERE invoice_id IS NOT NULL
    GROUP BY invoice_id
)
SELECT sources.invoice_id, b.branch_name, b.city, c.customer_type, c.gender, p.product_line, p.unit_price,
       d.full_date, t.sale_time, m.payment_method,
       s.quantity, s.tax, s.total, s.cogs, s.gross_income, s.gross_margin_percentage, c.rating,
       list_unique([branch_row, customer_row, product_row, date_row, time_row, payment_row, sales_row])::INTEGER
           AS source_rows
FROM sources
JOIN staged b ON b.raw_id = branch_row
JOIN staged c ON c.raw_id = customer_row
JOIN staged p ON p.raw_id = product_row
JOIN staged d ON d.raw_id = date_row
JOIN staged t ON t.raw_id = time_row
JOIN staged m ON m.raw_id = payment_row
JOIN staged s ON s.raw_id = sales_row
