WITH judged AS (
    SELECT raw_id, invoice_id, complete,
           list_filter([
               CASE WHEN invoice_id IS NULL THEN 'null_invoice_id' END,
               CASE WHEN branch_name IS NULL THEN 'null_branch' END,
               CASE WHEN city IS NULL THEN 'null_city' END,
               CASE WHEN customer_type IS NULL THEN 'null_customer_type' END,
               CASE WHEN product_line IS NULL THEN 'null_product_line' END,
               CASE WHEN full_date IS NULL THEN 'null_sale_date' END,
               CASE WHEN sale_time IS NULL THEN 'bad_sale_time' END,
               CASE WHEN payment_method IS NULL THEN 'null_payment' END,
               CASE WHEN too_long THEN 'label_too_long' END
           ], lambda reason: reason IS NOT NULL) AS reasons,
           bool_or(complete) OVER (PARTITION BY invoice_id) AS has_complete_copy
    FROM $staged_rows
)
SELECT raw_id, invoice_id, reasons[1] AS reason, len(reasons)::INTEGER AS reason_count, has_complete_copy
FROM judged
WHERE NOT complete
