SELECT (grouping(city) + grouping(branch_name) + grouping(product_line))::INTEGER AS rollup_level,
       city, branch_name, product_line, count(*) AS invoices, sum(quantity)::BIGINT AS units,
       sum(total) AS total_sales, sum(gross_income) AS gross_income
FROM sales_fact JOIN branch_dim USING (branch_id) JOIN product_dim USING (product_id)
GROUP BY ROLLUP (city, branch_name, product_line)
HAVING count(*) > 0
