WITH stored_raw AS (
    FROM raw_sales_data
), delivered AS (
    SELECT records.*, 1 + (arrived_at::DATE = (SELECT max(arrived_at)::DATE FROM csv_files))::INTEGER AS run_no
    FROM $source_to_raw records JOIN csv_files USING (file_path)
), raw_sales_data AS (
    SELECT *, 1 AS run_no FROM stored_raw
    UNION ALL BY NAME
    SELECT *, (SELECT coalesce(max(raw_id), 0) FROM stored_raw)
        + row_number() OVER (ORDER BY run_no, file_path, record_no) AS raw_id
    FROM delivered
)
SELECT *, 0 AS run_no FROM sales_fact
UNION ALL
SELECT facts.*, run_no FROM $inserted_facts facts JOIN $unstored_invoices USING (invoice_id)
