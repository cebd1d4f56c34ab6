-- Active keys that are not flagged.
WITH sets AS (SELECT DISTINCT set_name, k FROM key_members WHERE k IS NOT NULL)
SELECT k FROM sets WHERE set_name = 'active' EXCEPT SELECT k FROM sets WHERE set_name = 'flagged'
