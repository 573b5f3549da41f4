-- The ids of all six dimensions in one list.
SELECT 'branch_dim' AS table_name, 'branch_id' AS column_name, branch_id AS member_id FROM branch_dim
UNION ALL SELECT 'customer_dim', 'customer_id', customer_id FROM customer_dim
UNION ALL SELECT 'product_dim', 'product_id', product_id FROM product_dim
UNION ALL SELECT 'date_dim', 'date_id', date_id FROM date_dim
UNION ALL SELECT 'time_dim', 'time_id', time_id FROM time_dim
UNION ALL SELECT 'payment_dim', 'payment_id', payment_id FROM payment_dim
