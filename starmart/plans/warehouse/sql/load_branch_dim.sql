WITH sightings AS (
    FROM $staged_rows
    WHERE (length(branch_name) > 50 OR length(city) > 50) IS NOT TRUE
    QUALIFY row_number() OVER (PARTITION BY branch_name, city ORDER BY raw_id) = 1
)
SELECT *, false AS is_new FROM branch_dim
UNION ALL
SELECT (SELECT coalesce(max(branch_id), 0) FROM branch_dim) + row_number() OVER (ORDER BY raw_id),
       branch_name, city, true
FROM sightings s
ANTI JOIN branch_dim d ON d.branch_name IS NOT DISTINCT FROM s.branch_name AND d.city IS NOT DISTINCT FROM s.city
