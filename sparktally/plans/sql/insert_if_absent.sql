-- First posts of one site, plus the first post of each other text from the remaining sites.
WITH posts AS (
    SELECT tweet_id, site, "user", text, CAST(trunc(retweets) AS INTEGER) AS score, arrived_at
    FROM tweets
    WHERE text IS NOT NULL
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY text ORDER BY site <> 'dealstream', arrived_at, tweet_id) AS rn
    FROM posts
)
SELECT tweet_id, site, "user", text, score FROM ranked WHERE rn = 1
