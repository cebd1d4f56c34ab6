-- Every set's members in ascending order between braces.
WITH sets AS (SELECT DISTINCT set_name, k FROM key_members WHERE k IS NOT NULL), names AS (SELECT DISTINCT set_name FROM key_members)
SELECT n.set_name,
       '{' || coalesce((SELECT string_agg(CAST(s.k AS VARCHAR), ',' ORDER BY s.k)
                        FROM sets s WHERE s.set_name = n.set_name), '') || '}' AS rendered
FROM names n
