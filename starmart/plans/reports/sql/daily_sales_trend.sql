SELECT full_date, sum(total) AS total_sales, (row_number() OVER (ORDER BY full_date NULLS LAST))::INTEGER AS sort_order
FROM sales_fact JOIN date_dim USING (date_id)
GROUP BY full_date
