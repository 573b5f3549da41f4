WITH sales_fact AS (FROM sales_fact LIMIT 0),
     branch_dim AS (FROM branch_dim LIMIT 0),
     customer_dim AS (FROM customer_dim LIMIT 0),
     product_dim AS (FROM product_dim LIMIT 0),
     date_dim AS (FROM date_dim LIMIT 0),
     time_dim AS (FROM time_dim LIMIT 0),
     payment_dim AS (FROM payment_dim LIMIT 0)
SELECT * FROM $inserted_facts
