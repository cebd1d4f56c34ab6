-- Age band of every survey row.
SELECT tucaseid,
       CASE WHEN teage BETWEEN 15 AND 22 THEN 'young'
            WHEN teage BETWEEN 23 AND 55 THEN 'active' ELSE 'elder' END AS age
FROM survey_responses
