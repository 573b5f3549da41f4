WITH sightings AS (
    FROM $staged_rows
    WHERE (length(payment_method) > 20) IS NOT TRUE
    QUALIFY row_number() OVER (PARTITION BY payment_method ORDER BY raw_id) = 1
)
SELECT *, false AS is_new FROM payment_dim
UNION ALL
SELECT (SELECT coalesce(max(payment_id), 0) FROM payment_dim) + row_number() OVER (ORDER BY raw_id),
       payment_method, true
FROM sightings s
ANTI JOIN payment_dim d ON d.payment_method IS NOT DISTINCT FROM s.payment_method
