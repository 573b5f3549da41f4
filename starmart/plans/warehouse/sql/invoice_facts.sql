-- The facts for chosen_invoices, staged rows that the using statement provides, once raw has extended the dimensions.
SELECT invoice_id,
       (SELECT min(branch_id) FROM $load_branch_dim d
        WHERE d.branch_name = i.branch_name AND d.city = i.city) AS branch_id,
       (SELECT min(customer_id) FROM $load_customer_dim d
        WHERE d.customer_type = i.customer_type AND d.gender IS NOT DISTINCT FROM i.gender) AS customer_id,
       (SELECT min(product_id) FROM $load_product_dim d WHERE d.product_line = i.product_line) AS product_id,
       (SELECT min(date_id) FROM $load_date_dim d WHERE d.full_date = i.full_date) AS date_id,
       (SELECT min(time_id) FROM $load_time_dim d WHERE d.sale_time = i.sale_time) AS time_id,
       (SELECT min(payment_id) FROM $load_payment_dim d WHERE d.payment_method = i.payment_method) AS payment_id,
       quantity, tax, total, cogs, gross_income, gross_margin_percentage, rating
FROM chosen_invoices i
