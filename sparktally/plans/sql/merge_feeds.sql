-- Per text, the first-arriving post of the first site in name order holding it.
WITH posts AS (
    SELECT tweet_id, site, "user", text, CAST(trunc(retweets) AS INTEGER) AS score, arrived_at
    FROM tweets
    WHERE text IS NOT NULL
)
SELECT tweet_id, site, "user", text, score FROM (
    SELECT *, row_number() OVER (PARTITION BY text ORDER BY site, arrived_at, tweet_id) AS rn
    FROM posts
) WHERE rn = 1
