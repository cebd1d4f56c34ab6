-- Sex label of every survey row.
SELECT tucaseid, CASE WHEN tesex = 1 THEN 'male' ELSE 'female' END AS sex FROM survey_responses
