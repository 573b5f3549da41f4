SELECT product_line, sum(total) AS total_sales,
       (row_number() OVER (ORDER BY sum(total) DESC NULLS FIRST, product_line NULLS LAST))::INTEGER AS sort_order
FROM sales_fact JOIN product_dim USING (product_id)
GROUP BY product_line
QUALIFY sort_order <= 5
