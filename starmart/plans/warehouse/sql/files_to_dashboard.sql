WITH raw_sales_data AS (
    SELECT row_number() OVER (ORDER BY file_path, record_no) AS raw_id, * FROM $source_to_raw
), facts AS (
    SELECT * FROM $staged_rows WHERE complete QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY raw_id) = 1
)
SELECT 'sales_per_branch' AS report, branch_name AS label, sum(total)::DOUBLE AS measure FROM facts GROUP BY branch_name
UNION ALL
SELECT 'avg_rating_by_customer_type', customer_type, avg(rating) FROM facts GROUP BY customer_type
UNION ALL
(SELECT 'top_product_lines', product_line, sum(total)::DOUBLE FROM facts GROUP BY product_line
 ORDER BY sum(total) DESC NULLS FIRST, product_line LIMIT 5)
UNION ALL
SELECT 'payment_popularity', payment_method, count(*) FROM facts GROUP BY payment_method
UNION ALL
SELECT 'daily_sales_trend', full_date::VARCHAR, sum(total)::DOUBLE FROM facts GROUP BY full_date
