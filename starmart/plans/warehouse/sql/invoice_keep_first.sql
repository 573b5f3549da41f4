SELECT * EXCLUDE (load_id, loaded_at), count(*) OVER (PARTITION BY invoice_id) AS copies
FROM raw_sales_data
QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY raw_id) = 1
