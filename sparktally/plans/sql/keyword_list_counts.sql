-- Distinct texts per site matching each keyword list.
WITH sites AS (SELECT DISTINCT site FROM tweets),
lists AS (SELECT DISTINCT list_name FROM term_lists WHERE list_name IN ('google', 'apple')),
texts AS (SELECT DISTINCT site, text FROM tweets WHERE text IS NOT NULL),
hits AS (
    SELECT t.site, l.list_name, count(*) AS n
    FROM texts t, lists l
    WHERE EXISTS (
        SELECT 1 FROM term_lists k WHERE k.list_name = l.list_name AND contains(t.text, k.term)
    )
    GROUP BY t.site, l.list_name
)
SELECT s.site, l.list_name, coalesce(h.n, 0)::BIGINT AS n_texts
FROM sites s CROSS JOIN lists l
LEFT JOIN hits h ON h.site = s.site AND h.list_name = l.list_name
