-- Pairs of tokens that at least a tenth of the articles mention together.
WITH articles AS (
    SELECT line_no, substr(line, p + 14, length(line) - p - 29) AS text
    FROM (SELECT line_no, line, instr(line, '</title><text>') AS p FROM article_lines)
    WHERE p >= 15 AND p + 29 <= length(line)
), hits AS (
    SELECT DISTINCT line_no, token
    FROM (SELECT line_no, unnest(string_split(text, ' ')) AS token FROM articles)
    WHERE token <> ''
), counts AS (
    SELECT token, count(*) AS n FROM hits GROUP BY token
    HAVING 10 * count(*) >= (SELECT count(*) FROM articles)
), common AS (
    SELECT line_no, token, n FROM hits JOIN counts USING (token)
)
SELECT a.token AS token_a, b.token AS token_b, count(*) AS n_docs, any_value(a.n) AS n_a, any_value(b.n) AS n_b
FROM common a JOIN common b ON a.line_no = b.line_no AND a.token < b.token
GROUP BY a.token, b.token
HAVING 10 * count(*) >= (SELECT count(*) FROM articles)
