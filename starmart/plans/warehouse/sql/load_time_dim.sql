WITH sightings AS (
    FROM $staged_rows
    WHERE sale_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sale_time ORDER BY raw_id) = 1
)
SELECT *, false AS is_new FROM time_dim
UNION ALL
SELECT (SELECT coalesce(max(time_id), 0) FROM time_dim) + row_number() OVER (ORDER BY raw_id),
       sale_time, hour_num, minute_num, am_pm, time_bucket, true
FROM sightings s
ANTI JOIN time_dim d ON d.sale_time IS NOT DISTINCT FROM s.sale_time
