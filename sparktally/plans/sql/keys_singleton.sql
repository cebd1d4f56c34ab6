-- Domain keys flagged by equality with 1000.
SELECT DISTINCT k, k = 1000 AS in_set FROM key_members WHERE k IS NOT NULL
