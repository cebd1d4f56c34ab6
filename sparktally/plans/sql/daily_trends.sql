-- The ten words of each day that its posts use more than those of the seven days before.
WITH posts AS (
    SELECT text, CAST(min(arrived_at) AS DATE) AS day FROM tweets WHERE text IS NOT NULL GROUP BY text
), words AS (
    SELECT DISTINCT text, day, unnest(string_split(text, ' ')) AS word FROM posts
), daily AS (
    SELECT day, word, count(*) AS n_posts FROM words WHERE word <> '' GROUP BY day, word
), weekly AS (
    SELECT d.day, d.word, d.n_posts, CAST(coalesce(sum(p.n_posts), 0) AS BIGINT) AS n_week
    FROM daily d LEFT JOIN daily p ON p.word = d.word AND p.day BETWEEN d.day - 7 AND d.day - 1
    GROUP BY d.day, d.word, d.n_posts
), scored AS (
    SELECT *, (n_posts - n_week / 7) / sqrt(n_week / 7 + 1) AS score FROM weekly
    WHERE day >= (SELECT min(day) + 7 FROM posts)
)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY round(score, 9) DESC, word) AS INTEGER) AS position,
       word, n_posts, n_week, score
FROM scored
QUALIFY position <= 10
