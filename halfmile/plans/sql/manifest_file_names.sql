WITH tokens AS (
    SELECT line_no, unnest(words) AS token, generate_subscripts(words, 1) AS token_no
    FROM (SELECT line_no, regexp_extract_all(line, '[^ \t\r\n]+') AS words FROM url_manifest)
), urls AS (
    SELECT line_no, token_no::INTEGER AS token_no,
           CASE WHEN length(token) > 1 AND token[1] IN ('"', '''') AND token[1] = token[-1]
                THEN token[2:-2] ELSE token END AS url
    FROM tokens
)
SELECT line_no, token_no, url, string_split(rtrim(url, '/'), '/')[-1] AS file_name
FROM urls
