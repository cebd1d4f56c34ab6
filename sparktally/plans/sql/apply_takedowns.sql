-- Log rows whose text no takedown names.
SELECT * FROM tweets t
WHERE t.text IS NULL OR NOT EXISTS (SELECT 1 FROM takedowns d WHERE d.text = t.text)
