-- Domain keys that are multiples of 7.
SELECT DISTINCT k FROM key_members WHERE k IS NOT NULL AND k % 7 = 0
