SELECT branch_name, sum(total) AS total_sales,
       (row_number() OVER (ORDER BY sum(total) DESC NULLS FIRST, branch_name NULLS LAST))::INTEGER AS sort_order
FROM sales_fact JOIN branch_dim USING (branch_id)
GROUP BY branch_name
