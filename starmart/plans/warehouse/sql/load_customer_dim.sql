WITH sightings AS (
    FROM $staged_rows
    WHERE (length(customer_type) > 20 OR length(gender) > 10) IS NOT TRUE
    QUALIFY row_number() OVER (PARTITION BY customer_type, gender ORDER BY raw_id) = 1
)
SELECT *, false AS is_new FROM customer_dim
UNION ALL
SELECT (SELECT coalesce(max(customer_id), 0) FROM customer_dim) + row_number() OVER (ORDER BY raw_id),
       customer_type, gender, true
FROM sightings s
ANTI JOIN customer_dim d
    ON d.customer_type IS NOT DISTINCT FROM s.customer_type AND d.gender IS NOT DISTINCT FROM s.gender
