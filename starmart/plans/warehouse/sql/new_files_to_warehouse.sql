WITH stored_raw AS (
    FROM raw_sales_data
), raw_sales_data AS (
    FROM stored_raw UNION ALL BY NAME FROM $source_to_raw
)
SELECT 'raw_sales_data' AS table_name, (SELECT count(*) FROM stored_raw) AS rows_before, count(*) AS rows_after
FROM raw_sales_data
UNION ALL
SELECT unnest(['stg_branch', 'stg_customer', 'stg_date', 'stg_payment', 'stg_product', 'stg_sales']), 0, count(*)
FROM raw_sales_data
UNION ALL
SELECT 'stg_time', 0, count(sale_time) FROM $staged_rows
UNION ALL
SELECT table_name, rows_before, rows_after FROM $warehouse_load_restart
