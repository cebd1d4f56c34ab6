-- Number of articles mentioning both terms, for each pair of ranking terms.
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
), hits AS (
    SELECT a.line_no, t.term
    FROM articles a
    JOIN terms t ON list_contains(string_split(a.text, ' '), t.term)
)
SELECT x.term AS term_a, y.term AS term_b, count(*)::BIGINT AS n_docs
FROM hits x JOIN hits y ON x.line_no = y.line_no AND x.term < y.term
GROUP BY x.term, y.term
