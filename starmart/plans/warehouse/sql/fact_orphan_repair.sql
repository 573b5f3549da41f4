WITH blank_members (column_name, new_id) AS (
    SELECT 'branch_id', coalesce(min(branch_id) FILTER (branch_name IS NULL AND city IS NULL), max(branch_id) + 1, 1)
    FROM branch_dim
    UNION ALL
    SELECT 'customer_id',
           coalesce(min(customer_id) FILTER (customer_type IS NULL AND gender IS NULL), max(customer_id) + 1, 1)
    FROM customer_dim
    UNION ALL
    SELECT 'product_id', coalesce(min(product_id) FILTER (product_line IS NULL), max(product_id) + 1, 1)
    FROM product_dim
    UNION ALL
    SELECT 'date_id', coalesce(min(date_id) FILTER (full_date IS NULL), max(date_id) + 1, 1)
    FROM date_dim
    UNION ALL
    SELECT 'time_id', coalesce(min(time_id) FILTER (sale_time IS NULL), max(time_id) + 1, 1)
    FROM time_dim
    UNION ALL
    SELECT 'payment_id', coalesce(min(payment_id) FILTER (payment_method IS NULL), max(payment_id) + 1, 1)
    FROM payment_dim
)
SELECT invoice_id, column_name, member_id AS old_id, new_id
FROM sales_fact
UNPIVOT INCLUDE NULLS (member_id FOR column_name IN (branch_id, customer_id, product_id, date_id, time_id, payment_id))
ANTI JOIN $dimension_members USING (column_name, member_id)
JOIN blank_members USING (column_name)
