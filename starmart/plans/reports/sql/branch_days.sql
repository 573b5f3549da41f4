-- Invoices and sales for each branch and date with facts.
SELECT branch_id, branch_name, full_date, count(*) AS invoices, sum(total) AS total_sales
FROM sales_fact JOIN branch_dim USING (branch_id) JOIN date_dim USING (date_id)
WHERE full_date IS NOT NULL
GROUP BY ALL
