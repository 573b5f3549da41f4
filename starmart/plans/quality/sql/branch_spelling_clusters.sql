WITH counted_shops AS (
    SELECT branch_name, city, count(*) AS row_count FROM $staged_rows GROUP BY ALL
)
SELECT * FROM $shop_clusters
