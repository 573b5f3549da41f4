SELECT grouping(customer_type, gender, payment_method, time_bucket)::INTEGER AS grouping_mask,
       customer_type, gender, payment_method, time_bucket, count(*) AS invoices,
       count(DISTINCT branch_id) AS branches, sum(total) AS total_sales, avg(rating) AS avg_rating
FROM sales_fact JOIN customer_dim USING (customer_id) JOIN payment_dim USING (payment_id) JOIN time_dim USING (time_id)
GROUP BY CUBE (customer_type, gender, payment_method, time_bucket)
HAVING count(*) > 0
