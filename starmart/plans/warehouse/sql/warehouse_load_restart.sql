SELECT 'branch_dim' AS table_name, count(*) FILTER (NOT is_new) AS rows_before, count(*) AS rows_after,
       max(branch_id) AS max_id, 0::BIGINT AS added_by_rerun
FROM $load_branch_dim
UNION ALL SELECT 'customer_dim', count(*) FILTER (NOT is_new), count(*), max(customer_id), 0 FROM $load_customer_dim
UNION ALL SELECT 'product_dim', count(*) FILTER (NOT is_new), count(*), max(product_id), 0 FROM $load_product_dim
UNION ALL SELECT 'date_dim', count(*) FILTER (NOT is_new), count(*), max(date_id), 0 FROM $load_date_dim
UNION ALL SELECT 'time_dim', count(*) FILTER (NOT is_new), count(*), max(time_id), 0 FROM $load_time_dim
UNION ALL SELECT 'payment_dim', count(*) FILTER (NOT is_new), count(*), max(payment_id), 0 FROM $load_payment_dim
UNION ALL SELECT 'sales_fact', count(*), count(*) + (SELECT count(*) FROM $unstored_invoices), NULL, 0 FROM sales_fact
