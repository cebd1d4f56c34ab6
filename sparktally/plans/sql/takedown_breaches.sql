-- Posts that arrived after a takedown of their text was requested.
SELECT tweet_id, any_value(site) AS site, any_value(arrived_at) AS arrived_at, min(first_requested_at) AS first_requested_at
FROM tweets JOIN (SELECT text, min(requested_at) AS first_requested_at FROM takedowns GROUP BY text) USING (text)
WHERE first_requested_at <= arrived_at
GROUP BY tweet_id
