-- Distinct deliveries per site and UTC hour of writing.
SELECT site, date_trunc('hour', created_at) AS window_start, count(DISTINCT tweet_id)::BIGINT AS n_posts
FROM tweets
WHERE created_at IS NOT NULL
GROUP BY site, date_trunc('hour', created_at)
