-- Log rows shared at least 100 times.
SELECT * FROM tweets WHERE retweets >= 100
