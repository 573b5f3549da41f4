SELECT file_path,
       first(file_path) OVER copies AS original_path,
       date_sub('second', first(arrived_at) OVER copies, arrived_at) AS delay_seconds,
       strlen(file_text) AS size_bytes
FROM csv_files
WHERE file_text <> ''
WINDOW copies AS (PARTITION BY file_text ORDER BY arrived_at, file_path)
QUALIFY row_number() OVER copies > 1
