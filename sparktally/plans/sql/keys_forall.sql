-- Per set, whether all members are positive.
SELECT set_name, coalesce(bool_and(k > 0) FILTER (WHERE k IS NOT NULL), true) AS all_positive
FROM key_members GROUP BY set_name
