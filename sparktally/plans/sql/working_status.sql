-- Working status of every survey row.
SELECT tucaseid, CASE WHEN telfs >= 1 AND telfs < 3 THEN 'working' ELSE 'not working' END AS working
FROM survey_responses
