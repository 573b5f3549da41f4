WITH sales AS (
    SELECT *, full_date + sale_time::TIME AS moment FROM $first_rows WHERE total > 0
)
SELECT a.invoice_id AS first_invoice_id, b.invoice_id AS second_invoice_id,
       date_sub('second', a.moment, b.moment)::INTEGER AS gap_seconds, total AS sales_amount
FROM sales a JOIN sales b USING (branch_name, city, product_line, total)
WHERE b.moment BETWEEN a.moment AND a.moment + INTERVAL 60 SECOND AND (a.moment < b.moment OR a.raw_id < b.raw_id)
