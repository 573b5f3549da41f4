WITH sightings AS (
    FROM $staged_rows
    QUALIFY row_number() OVER (PARTITION BY full_date ORDER BY raw_id) = 1
)
SELECT *, false AS is_new FROM date_dim
UNION ALL
SELECT (SELECT coalesce(max(date_id), 0) FROM date_dim) + row_number() OVER (ORDER BY raw_id),
       full_date, day_num, month_num, year_num, weekday, true
FROM sightings s
ANTI JOIN date_dim d ON d.full_date IS NOT DISTINCT FROM s.full_date
