SELECT raw_id, invoice_id, branch_name, full_date AS sale_date,
       max(full_date) OVER (
           PARTITION BY branch_name ORDER BY raw_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_seen,
       (latest_seen - full_date)::INTEGER AS days_behind
FROM $staged_rows
WHERE branch_name IS NOT NULL AND full_date <= loaded_at::DATE
QUALIFY days_behind > 7
