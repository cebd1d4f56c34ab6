-- Rows exported as a JSON feed: site as user, text, and the share count truncated.
SELECT site AS "user", text, trunc(retweets) AS retweets
FROM tweets
WHERE text IS NOT NULL AND retweets IS NOT NULL
