-- The ten most relevant articles of each term list, by BM25.
WITH articles AS (
    SELECT line_no, string_split(substr(line, p + 14, length(line) - p - 29), ' ') AS parts
    FROM (SELECT line_no, line, instr(line, '</title><text>') AS p FROM article_lines)
    WHERE p >= 15 AND p + 29 <= length(line)
), words AS (
    SELECT line_no, list_filter(parts, lambda x: x <> '') AS tokens FROM articles
), totals AS (
    SELECT count(*) AS n, avg(len(tokens)) AS mean FROM words
), hits AS (
    SELECT line_no, token, any_value(n_tokens) AS n_tokens, count(*) AS tf
    FROM (SELECT line_no, len(tokens) AS n_tokens, unnest(tokens) AS token FROM words)
    GROUP BY line_no, token
), holding AS (
    SELECT token, count(*) AS df FROM hits GROUP BY token
), scores AS (
    SELECT list_name, line_no,
           sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * 2.2 * tf / (tf + 0.3 + 0.9 * n_tokens / mean)) AS score
    FROM (SELECT DISTINCT list_name, term AS token FROM term_lists)
    JOIN hits USING (token) JOIN holding USING (token) CROSS JOIN totals
    GROUP BY list_name, line_no
)
SELECT list_name, position, line_no, score
FROM (SELECT *, row_number() OVER (PARTITION BY list_name ORDER BY round(score, 9) DESC, line_no) AS position FROM scores)
WHERE position <= 10
