SELECT payment_method, count(*) AS num_transactions,
       (row_number() OVER (ORDER BY count(*) DESC, payment_method NULLS LAST))::INTEGER AS sort_order
FROM sales_fact JOIN payment_dim USING (payment_id)
GROUP BY payment_method
