SELECT 'sales_per_branch' AS report, branch_name AS label, total_sales::DOUBLE AS measure FROM $sales_per_branch
UNION ALL SELECT 'avg_rating_by_customer_type', customer_type, avg_rating FROM $avg_rating_by_customer_type
UNION ALL SELECT 'top_product_lines', product_line, total_sales::DOUBLE FROM $top_product_lines
UNION ALL SELECT 'payment_popularity', payment_method, num_transactions FROM $payment_popularity
UNION ALL SELECT 'daily_sales_trend', full_date::VARCHAR, total_sales::DOUBLE FROM $daily_sales_trend
