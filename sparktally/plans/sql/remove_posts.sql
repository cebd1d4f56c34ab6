-- First-arriving posts per text, less those a takedown names.
WITH posts AS (
    SELECT tweet_id, site, "user", text, CAST(trunc(retweets) AS INTEGER) AS score, arrived_at
    FROM tweets
    WHERE text IS NOT NULL
), firsts AS (
    SELECT tweet_id, site, "user", text, score FROM (
        SELECT *, row_number() OVER (PARTITION BY text ORDER BY arrived_at, tweet_id) AS rn
        FROM posts
    ) WHERE rn = 1
)
SELECT * FROM firsts f WHERE NOT EXISTS (SELECT 1 FROM takedowns d WHERE d.text = f.text)
