SELECT city, window_start, count(*) AS row_count, sum(total) AS total_sales
FROM (
    SELECT city, total,
           full_date + to_minutes(hour_num * 60 + minute_num // 15 * 15 - unnest([0, 15, 30, 45])) AS window_start
    FROM $staged_rows
    WHERE city IS NOT NULL AND full_date IS NOT NULL AND sale_time IS NOT NULL
)
GROUP BY ALL
