-- Every site's log rows in arrival order.
SELECT site,
       list({'tweet_id': tweet_id, 'text': text, 'retweets': retweets}
            ORDER BY arrived_at, tweet_id, text, retweets) AS posts
FROM tweets
GROUP BY site
