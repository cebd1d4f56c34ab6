-- Active members divided by 10, rounded down.
SELECT DISTINCT CAST((CAST(k AS HUGEINT) - ((CAST(k AS HUGEINT) % 10) + 10) % 10) // 10 AS BIGINT) AS k
FROM key_members WHERE set_name = 'active' AND k IS NOT NULL
