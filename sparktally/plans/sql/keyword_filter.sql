-- Log rows whose text holds a keyword of the first list as a case-sensitive substring.
SELECT tweet_id, site, text FROM tweets t
WHERE EXISTS (
    SELECT 1 FROM term_lists k WHERE k.list_name = 'google' AND contains(t.text, k.term)
)
