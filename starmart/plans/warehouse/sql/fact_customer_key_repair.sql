SELECT f.invoice_id, f.customer_id AS old_customer_id, min(d.customer_id) AS customer_id
FROM sales_fact f
JOIN $first_rows r USING (invoice_id)
JOIN customer_dim d ON d.customer_type = r.customer_type AND d.gender IS NOT DISTINCT FROM r.gender
GROUP BY f.invoice_id, f.customer_id
HAVING min(d.customer_id) IS DISTINCT FROM f.customer_id
