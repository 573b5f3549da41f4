SELECT branch_id, branch_name, city, count(invoice_id) AS invoices, count(*) FILTER (total < 0) AS refunds,
       count(DISTINCT product_id) AS product_lines, sum(total) AS total_sales, sum(gross_income) AS gross_income,
       avg(total) AS avg_total, avg(rating) AS avg_rating,
       CASE WHEN sum(total) IS NOT NULL
            THEN (rank() OVER (PARTITION BY city ORDER BY sum(total) DESC NULLS LAST))::INTEGER END AS city_rank
FROM branch_dim LEFT JOIN sales_fact USING (branch_id)
GROUP BY branch_id, branch_name, city
