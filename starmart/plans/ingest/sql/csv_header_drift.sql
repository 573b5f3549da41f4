WITH first_lines AS (
    SELECT file_path,
           list_filter(regexp_split_to_array(regexp_replace(file_text, '^\x{FEFF}', ''), '\r?\n'),
               lambda x: x <> '')[1] AS line
    FROM csv_files
    WHERE file_path NOT LIKE '%/%' AND file_path LIKE '%.csv'
), headers AS (
    SELECT file_path,
           regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
               .list_transform(lambda x: CASE WHEN x LIKE '"%"' THEN replace(x[2:-2], '""', '"') ELSE x END)
               .list_transform(lambda x: trim(lower(x), ' ')) AS fields
    FROM first_lines
    WHERE line IS NOT NULL
), compared AS (
    SELECT *, (SELECT fields FROM headers GROUP BY fields ORDER BY count(*) DESC, min(file_path) LIMIT 1) AS usual
    FROM headers
)
SELECT file_path,
       len(fields)::INTEGER AS field_count,
       list_filter(range(1, len(fields) + 2), lambda i: fields[i] IS DISTINCT FROM usual[i])[1]::INTEGER
           AS first_difference,
       list_sort(fields) = list_sort(usual) AS reordered
FROM compared
WHERE fields <> usual
