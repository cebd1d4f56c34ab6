-- Whether the round brackets of each article text balance.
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
), chars AS (
    SELECT line_no,
           unnest(regexp_extract_all(text, '[()]')) AS c,
           generate_subscripts(regexp_extract_all(text, '[()]'), 1) AS i
    FROM articles
), depth AS (
    SELECT line_no, i,
           sum(CASE WHEN c = '(' THEN 1 ELSE -1 END) OVER (PARTITION BY line_no ORDER BY i) AS d
    FROM chars
), per_article AS (
    SELECT line_no, min(d) AS lowest, arg_max(d, i) AS final FROM depth GROUP BY line_no
)
SELECT a.line_no, coalesce(p.lowest >= 0 AND p.final = 0, true) AS balanced
FROM articles a LEFT JOIN per_article p USING (line_no)
