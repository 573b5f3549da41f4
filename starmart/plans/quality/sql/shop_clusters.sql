-- The spelling clusters of counted_shops (branch_name, city, row_count), which the using statement provides.
WITH RECURSIVE shops AS (
    FROM counted_shops WHERE length(branch_name) BETWEEN 1 AND 50 AND length(city) BETWEEN 1 AND 50
), links AS (
    -- DuckDB's levenshtein counts bytes, so the three kinds of edit are spelt out for code points.
    SELECT city, a.branch_name AS one, b.branch_name AS other
    FROM shops a JOIN shops b USING (city)
    WHERE abs(length(one) - length(other)) <= 1 AND list_bool_or([
        left(one, i - 1) = left(other, i - 1) AND (
            one[i + 1:] = other[i + 1:] OR one[i + 1:] = other[i:] OR one[i:] = other[i + 1:])
        FOR i IN range(1, length(one) + 2)])
), reach AS (
    SELECT city, branch_name, branch_name AS reached FROM shops
    UNION
    SELECT reach.city, branch_name, other FROM reach JOIN links ON links.city = reach.city AND one = reached
)
SELECT own.branch_name, own.city, own.row_count,
       first(fellow.branch_name ORDER BY fellow.row_count DESC, fellow.branch_name) AS canonical_name,
       count(*) AS cluster_size, sum(fellow.row_count)::BIGINT AS cluster_rows
FROM shops own
JOIN reach USING (city, branch_name)
JOIN shops fellow ON fellow.city = own.city AND fellow.branch_name = reached
GROUP BY own.branch_name, own.city, own.row_count
