-- Whether each takedown text is exactly the text of some logged post.
SELECT d.takedown_id, EXISTS (SELECT 1 FROM tweets t WHERE t.text = d.text) AS found
FROM takedowns d
