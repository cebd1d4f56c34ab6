-- Flagged-set rows marked by whether their key is an active member.
SELECT m.member_id,
       m.k IS NOT NULL AND EXISTS (
           SELECT 1 FROM key_members a WHERE a.set_name = 'active' AND a.k = m.k) AS in_active
FROM key_members m WHERE m.set_name = 'flagged'
