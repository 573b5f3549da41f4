SELECT branch_name, weekday, count(*) AS invoices,
       coalesce(sum(total) FILTER (time_bucket = 'Morning'), 0) AS morning_sales,
       coalesce(sum(total) FILTER (time_bucket = 'Afternoon'), 0) AS afternoon_sales,
       coalesce(sum(total) FILTER (time_bucket = 'Evening'), 0) AS evening_sales,
       coalesce(sum(total) FILTER (time_bucket = 'Night'), 0) AS night_sales
FROM sales_fact JOIN branch_dim USING (branch_id) JOIN date_dim USING (date_id) JOIN time_dim USING (time_id)
GROUP BY branch_name, weekday
