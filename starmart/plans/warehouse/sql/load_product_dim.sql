WITH sightings AS (
    FROM $staged_rows
    WHERE (length(product_line) > 100) IS NOT TRUE
    QUALIFY row_number() OVER (PARTITION BY product_line ORDER BY raw_id) = 1
)
SELECT *, false AS is_new FROM product_dim
UNION ALL
SELECT (SELECT coalesce(max(product_id), 0) FROM product_dim) + row_number() OVER (ORDER BY raw_id),
       product_line, unit_price, true
FROM sightings s
ANTI JOIN product_dim d ON d.product_line IS NOT DISTINCT FROM s.product_line
