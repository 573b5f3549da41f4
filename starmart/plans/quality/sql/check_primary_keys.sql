SELECT table_name, key_value, CASE WHEN key_value IS NULL THEN 'null_key' ELSE 'repeated_key' END AS violation,
       count(*) AS row_count
FROM (
    SELECT table_name, member_id::VARCHAR AS key_value FROM $dimension_members
    UNION ALL SELECT 'sales_fact', invoice_id FROM sales_fact
    UNION ALL SELECT 'raw_sales_data', invoice_id FROM raw_sales_data
)
GROUP BY table_name, key_value
HAVING key_value IS NULL OR count(*) > 1
