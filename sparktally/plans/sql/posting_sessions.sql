-- Each account's posts, split at pauses of more than 30 minutes.
WITH posts AS (
    SELECT DISTINCT tweet_id, "user", created_at FROM tweets WHERE created_at IS NOT NULL
), numbered AS (
    SELECT *, sum(CAST(starts AS INT)) OVER (PARTITION BY "user" ORDER BY created_at, tweet_id ROWS UNBOUNDED PRECEDING) AS number
    FROM (
        SELECT *, coalesce(created_at - lag(created_at) OVER w > INTERVAL 30 MINUTES, true) AS starts
        FROM posts WINDOW w AS (PARTITION BY "user" ORDER BY created_at, tweet_id)
    )
)
SELECT "user", min(created_at) AS session_start, max(created_at) AS session_end, count(*) AS n_posts
FROM numbered
GROUP BY "user", number
