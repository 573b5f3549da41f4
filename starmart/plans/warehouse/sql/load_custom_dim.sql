SELECT 'price_point_dim' AS dim_name, row_number() OVER (ORDER BY raw_id) AS member_id,
       product_line, unit_price, branch AS branch_name
FROM (FROM $cleaned_rows QUALIFY row_number() OVER (PARTITION BY product_line, unit_price ORDER BY raw_id) = 1)
UNION ALL BY NAME
SELECT 'receipt_dim' AS dim_name, row_number() OVER (ORDER BY raw_id) AS member_id,
       invoice_id, payment AS payment_method
FROM $cleaned_rows
