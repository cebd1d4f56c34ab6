-- Every log row numbered within its site in arrival order, exact replays side by side.
SELECT site,
       row_number() OVER (
           PARTITION BY site
           ORDER BY arrived_at NULLS FIRST, tweet_id NULLS FIRST, text NULLS FIRST,
                    retweets NULLS FIRST
       ) AS position,
       tweet_id, text, retweets
FROM tweets
