-- The first-arriving post with the highest score, ties to the smallest text.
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
SELECT * FROM firsts WHERE score IS NOT NULL ORDER BY score DESC, text LIMIT 1
