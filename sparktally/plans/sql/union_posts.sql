-- Union by text of the even-id and odd-id post sets, the even side winning.
WITH posts AS (
    SELECT tweet_id, site, "user", text, CAST(trunc(retweets) AS INTEGER) AS score, arrived_at
    FROM tweets
    WHERE text IS NOT NULL
)
SELECT tweet_id, site, "user", text, score FROM (
    SELECT *, row_number() OVER (
        PARTITION BY text ORDER BY tweet_id % 2 <> 0, arrived_at, tweet_id) AS rn
    FROM posts
) WHERE rn = 1
