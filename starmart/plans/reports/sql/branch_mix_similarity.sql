WITH mixes AS (
    SELECT branch_id, product_id, count(*) / sqrt(sum(count(*) * count(*)) OVER (PARTITION BY branch_id)) AS weight
    FROM sales_fact JOIN branch_dim USING (branch_id) JOIN product_dim USING (product_id)
    GROUP BY branch_id, product_id
), similarities AS (
    SELECT a.branch_id, b.branch_id AS peer_branch_id, sum(a.weight * b.weight) AS similarity
    FROM mixes a JOIN mixes b USING (product_id)
    WHERE a.branch_id <> b.branch_id
    GROUP BY ALL
)
SELECT branch_id,
       (row_number() OVER (
           PARTITION BY branch_id ORDER BY round(similarity, 9) DESC, peer_branch_id))::INTEGER AS sort_order,
       peer_branch_id, similarity
FROM similarities
QUALIFY sort_order <= 3
