WITH texts AS (
  SELECT is_item, id, regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
), windows AS (
  SELECT id AS item_id, least(len(words), 10) AS size,
    unnest(list_transform(range(1, greatest(len(words) - 8, 2)), lambda i: array_to_string(words[i:i + 9], ' '))) AS run
  FROM texts WHERE is_item AND len(words) > 0
), places AS (
  SELECT id, place, list(word) OVER (PARTITION BY id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
  FROM (SELECT id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts WHERE NOT is_item)
), hits AS (
  SELECT id, item_id::VARCHAR AS item, unnest(range(place, place + size)) AS place
  FROM (SELECT id, place, size, array_to_string(ahead[1:size], ' ') AS run
        FROM places, (SELECT DISTINCT size FROM windows))
  JOIN windows USING (size, run)
), found AS (
  SELECT id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
    string_agg(DISTINCT item, ',' ORDER BY item) AS items
  FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
  sha256(coalesce(items, '')) AS items_sha256, found.id IS NOT NULL AS contaminated
FROM texts LEFT JOIN found USING (id) WHERE NOT is_item
