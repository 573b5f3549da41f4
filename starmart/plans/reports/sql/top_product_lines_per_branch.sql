SELECT branch_name,
       (row_number() OVER (
           PARTITION BY branch_name
           ORDER BY sum(total) DESC NULLS FIRST, product_line NULLS LAST))::INTEGER AS sort_order,
       product_line, sum(total) AS total_sales,
       sum(total)::DOUBLE / nullif(sum(sum(total)) OVER (PARTITION BY branch_name), 0) AS revenue_share
FROM sales_fact JOIN branch_dim USING (branch_id) JOIN product_dim USING (product_id)
GROUP BY branch_name, product_line
QUALIFY sort_order <= 5
