-- The first-arriving post of every distinct text within each site.
WITH posts AS (
    SELECT tweet_id, site, "user", text, CAST(trunc(retweets) AS INTEGER) AS score, arrived_at
    FROM tweets
    WHERE text IS NOT NULL
)
SELECT tweet_id, site, "user", text, score FROM (
    SELECT *, row_number() OVER (PARTITION BY site, text ORDER BY arrived_at, tweet_id) AS rn
    FROM posts
) WHERE rn = 1
