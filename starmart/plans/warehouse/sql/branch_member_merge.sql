WITH members AS (
    SELECT branch_id, branch_name, city, count(invoice_id) AS facts
    FROM branch_dim LEFT JOIN sales_fact USING (branch_id)
    GROUP BY ALL
), counted_shops AS (
    SELECT branch_name, city, sum(facts) AS row_count, min(branch_id) AS shop_id FROM members GROUP BY ALL
), clustered AS (
    SELECT branch_name, city, canonical_name, counted_shops.row_count, shop_id,
           list_filter(regexp_extract_all(branch_name, '\pN+|[\pL\pM]+'),
               lambda token: regexp_full_match(token, '\pN+|.')) AS numbering
    FROM $shop_clusters JOIN counted_shops USING (branch_name, city)
)
SELECT branch_id, members.branch_name, members.city, main.shop_id AS main_id, main.branch_name AS main_name, facts,
       CASE WHEN main.numbering <> own.numbering THEN 'other_number'
            WHEN own.branch_name <> main_name AND 10 * own.row_count > main.row_count THEN 'too_large'
            WHEN EXISTS (
                FROM clustered other
                WHERE other.city = own.city AND other.canonical_name = own.canonical_name
                  AND other.numbering = own.numbering
                  AND other.branch_name <> main.branch_name AND 10 * other.row_count > main.row_count
            ) AND NOT list_bool_or([
                left(own.branch_name, i - 1) = left(main_name, i - 1) AND (
                    own.branch_name[i + 1:] IN (main_name[i + 1:], main_name[i:])
                    OR own.branch_name[i:] = main_name[i + 1:])
                FOR i IN range(1, length(main_name) + 2)]) THEN 'ambiguous'
            ELSE 'merged' END AS status
FROM members
JOIN clustered own USING (branch_name, city)
JOIN clustered main ON main.city = own.city AND main.canonical_name = own.canonical_name
    AND (-main.row_count, main.branch_name, main.shop_id) < (-own.row_count, own.branch_name, branch_id)
WHERE facts > 0
QUALIFY row_number() OVER (
    PARTITION BY branch_id ORDER BY main.numbering <> own.numbering, main.row_count DESC, main.branch_name) = 1
