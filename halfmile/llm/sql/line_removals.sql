WITH lists AS (
    SELECT doc_id, string_split(text, chr(10)) AS l FROM documents
), lines AS (
    SELECT doc_id, unnest(range(1, len(l) + 1)) AS i, unnest(l) AS line,
        unnest(list_transform(range(1, len(l) - 1), lambda i: array_to_string(l[i:i + 2], chr(10)))) AS three
    FROM lists
), windows AS (
    SELECT *, coalesce(regexp_matches(three, '[^\x20\x09-\x0D]'), false)
        AND row_number() OVER (PARTITION BY three ORDER BY doc_id, i) > 1 AS repeated
    FROM lines
), covered AS (
    SELECT doc_id, i, line, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY i ROWS 2 PRECEDING) AS removed
    FROM windows
)
SELECT doc_id, count(line) AS n_lines, count(line) FILTER (removed) AS n_removed_lines,
    CASE WHEN count(line) > 0 THEN coalesce(string_agg(line, chr(10) ORDER BY i) FILTER (NOT removed), '') END AS text
FROM lists LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
