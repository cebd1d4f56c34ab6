-- Even members of the active set.
SELECT DISTINCT k FROM key_members WHERE set_name = 'active' AND k IS NOT NULL AND k % 2 = 0
