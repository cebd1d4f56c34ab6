-- Per set, whether some member is a multiple of 1000.
SELECT set_name, coalesce(bool_or(k % 1000 = 0) FILTER (WHERE k IS NOT NULL), false) AS any_thousand
FROM key_members GROUP BY set_name
