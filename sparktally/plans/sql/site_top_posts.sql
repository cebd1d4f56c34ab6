-- The three best-scored first posts of every site.
WITH posts AS (
    SELECT tweet_id, site, "user", text, CAST(trunc(retweets) AS INTEGER) AS score, arrived_at
    FROM tweets
    WHERE text IS NOT NULL
), per_site AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY site, text ORDER BY arrived_at, tweet_id) AS rn
        FROM posts
    ) WHERE rn = 1 AND score IS NOT NULL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY site ORDER BY score DESC, text) AS position
    FROM per_site
)
SELECT site, position::INTEGER AS position, tweet_id, text, score FROM ranked WHERE position <= 3
