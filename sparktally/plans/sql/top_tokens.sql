-- The 100 tokens found in the most articles, ties broken by token.
WITH framed AS (
    SELECT line_no, line, instr(line, '</title><text>') AS p, length(line) AS n
    FROM article_lines
), articles AS (
    SELECT line_no,
           substring(line, 15, p - 15) AS title,
           substring(line, p + 14, n - p - 29) AS text
    FROM framed
    WHERE p >= 15 AND p + 29 <= n
), terms AS (
    SELECT DISTINCT term FROM term_lists WHERE list_name = 'langs'
), toks AS (
    SELECT DISTINCT line_no, unnest(string_split(text, ' ')) AS token FROM articles
), counts AS (
    SELECT token, count(*)::BIGINT AS n_docs FROM toks WHERE token <> '' GROUP BY token
)
SELECT (row_number() OVER (ORDER BY n_docs DESC, token))::INTEGER AS rank, token, n_docs
FROM counts
ORDER BY n_docs DESC, token
LIMIT 100
