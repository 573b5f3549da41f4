SELECT file_path, count(*) AS row_count, count(DISTINCT invoice_id) AS invoices, sum(sales_amount) AS total_sales
FROM $source_to_raw
GROUP BY file_path
