WITH lists AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS w
    FROM (SELECT false, doc_id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark) t(is_item, id, text)
), windows AS (
    SELECT id AS item_id, least(len(w), 13) AS n,
        unnest(list_transform(range(1, greatest(len(w) - 11, 2)), lambda i: array_to_string(w[i:i + 12], ' '))) AS passage
    FROM lists WHERE is_item AND len(w) > 0
), passages AS (
    SELECT id AS doc_id, n, unnest(range(1, len(w) - n + 2)) AS first,
        unnest(list_transform(range(1, len(w) - n + 2), lambda i: array_to_string(w[i:i + n - 1], ' '))) AS passage
    FROM lists, (SELECT DISTINCT n FROM windows) WHERE NOT is_item
), hits AS (
    SELECT doc_id, item_id, unnest(range(first, first + n)) AS i FROM passages JOIN windows USING (n, passage)
)
SELECT id AS doc_id, any_value(len(w)) AS n_words, count(DISTINCT i) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM lists LEFT JOIN hits ON id = hits.doc_id
WHERE NOT is_item
GROUP BY id
