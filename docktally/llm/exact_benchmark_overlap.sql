-- The exact matches of the benchmark overlap query once more in DuckDB SQL, by listing every window of every document.
WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents UNION ALL SELECT NULL, item_id, text FROM benchmark
),
worded AS MATERIALIZED (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
),
phrases AS MATERIALIZED (
    SELECT item_id, least(len(words), 10) AS length,
        unnest([array_to_string(words[i:i + 9], ' ') FOR i IN range(1, greatest(len(words) - 8, 2))]) AS phrase
    FROM worded WHERE doc_id IS NULL AND len(words) > 0
),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - length + 2)) AS start,
        unnest([array_to_string(words[i:i + length - 1], ' ') FOR i IN range(1, len(words) - length + 2)]) AS phrase
    FROM (SELECT *, unnest((SELECT list(DISTINCT length) FROM phrases)) AS length FROM worded WHERE doc_id IS NOT NULL)
),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM (SELECT doc_id, item_id, unnest(range(start, start + length)) AS place FROM windows JOIN phrases USING (phrase))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, items IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
