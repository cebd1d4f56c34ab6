-- First-arriving posts holding any keyword of either list, numbered by score, then text.
WITH posts AS (
    SELECT tweet_id, site, "user", text, CAST(trunc(retweets) AS INTEGER) AS score, arrived_at
    FROM tweets
    WHERE text IS NOT NULL
), firsts AS (
    SELECT tweet_id, site, "user", text, score FROM (
        SELECT *, row_number() OVER (PARTITION BY text ORDER BY arrived_at, tweet_id) AS rn
        FROM posts
    ) WHERE rn = 1
), keywords AS (
    SELECT DISTINCT term FROM term_lists WHERE list_name IN ('google', 'apple')
)
SELECT *, row_number() OVER (ORDER BY score DESC NULLS LAST, text) AS position
FROM firsts f
WHERE EXISTS (SELECT 1 FROM keywords k WHERE contains(f.text, k.term))
ORDER BY position
