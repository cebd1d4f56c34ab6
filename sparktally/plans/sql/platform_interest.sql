-- Posts and shares of two phone platforms by day, with sums over seven days.
WITH posts AS (
    SELECT text, CAST(arrived_at AS DATE) AS day, coalesce(CAST(trunc(retweets) AS BIGINT), 0) AS score
    FROM (SELECT *, row_number() OVER (PARTITION BY text ORDER BY arrived_at, tweet_id) AS n FROM tweets WHERE text IS NOT NULL)
    WHERE n = 1
), matching AS (
    SELECT DISTINCT list_name AS platform, text, day, score
    FROM posts JOIN term_lists ON list_name IN ('google', 'apple') AND contains(text, term)
), calendar AS (
    SELECT platform, CAST(unnest(generate_series(min(CAST(arrived_at AS DATE)), max(CAST(arrived_at AS DATE)), INTERVAL 1 DAY)) AS DATE) AS day
    FROM tweets, (VALUES ('google'), ('apple')) AS p(platform)
    GROUP BY platform
), days AS (
    SELECT platform, day, count(text) AS n_posts, coalesce(sum(score), 0) AS total_score
    FROM calendar LEFT JOIN matching USING (platform, day)
    GROUP BY platform, day
)
SELECT platform, day, n_posts, CAST(total_score AS BIGINT) AS total_score,
       CAST(sum(n_posts) OVER w AS BIGINT) AS n_posts_7d, CAST(sum(total_score) OVER w AS BIGINT) AS total_score_7d
FROM days
WINDOW w AS (PARTITION BY platform ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
