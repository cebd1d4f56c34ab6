-- Keys in both the active and the flagged set.
WITH sets AS (SELECT DISTINCT set_name, k FROM key_members WHERE k IS NOT NULL)
SELECT k FROM sets WHERE set_name = 'active' INTERSECT SELECT k FROM sets WHERE set_name = 'flagged'
