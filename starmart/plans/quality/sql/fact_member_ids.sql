-- One row for each non-null dimension id of each fact.
SELECT invoice_id, column_name, member_id
FROM sales_fact
UNPIVOT (member_id FOR column_name IN (branch_id, customer_id, product_id, date_id, time_id, payment_id))
