SELECT invoice_id, branch_name, city, customer_type, gender, product_line, unit_price, full_date, weekday,
       sale_time, time_bucket, payment_method, quantity, tax, total, cogs, gross_income, gross_margin_percentage, rating
FROM sales_fact
JOIN branch_dim USING (branch_id)
JOIN customer_dim USING (customer_id)
JOIN product_dim USING (product_id)
JOIN date_dim USING (date_id)
JOIN time_dim USING (time_id)
JOIN payment_dim USING (payment_id)
