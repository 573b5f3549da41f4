SELECT customer_type, avg(rating) AS avg_rating
FROM sales_fact JOIN customer_dim USING (customer_id)
GROUP BY customer_type
