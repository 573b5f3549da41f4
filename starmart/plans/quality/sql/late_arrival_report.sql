WITH delays AS (
    SELECT branch_name, (loaded_at::DATE - full_date)::INTEGER AS delay FROM $staged_rows WHERE full_date IS NOT NULL
)
SELECT branch_name, count(*) AS row_count,
       count(*) FILTER (delay < 0) AS future_rows,
       count(*) FILTER (delay BETWEEN 0 AND 1) AS on_time_rows,
       count(*) FILTER (delay BETWEEN 2 AND 7) AS late_rows,
       count(*) FILTER (delay > 7) AS very_late_rows,
       max(delay) AS max_delay,
       list(delay ORDER BY delay)[(count(*) * 95 + 99) // 100] AS p95_delay
FROM delays
GROUP BY branch_name
