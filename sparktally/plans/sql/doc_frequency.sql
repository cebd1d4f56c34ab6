-- Number of articles mentioning Java as a space-separated token.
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
)
SELECT count(*) FILTER (WHERE list_contains(string_split(text, ' '), 'Java'))::BIGINT AS n_docs
FROM articles
