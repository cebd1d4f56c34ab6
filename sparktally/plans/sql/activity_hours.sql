-- Hours per activity class of every survey row.
WITH lists AS (
    SELECT telfs, tesex, teage, tucaseid,
           list_value(*COLUMNS('^t(01[0-9]{4}|03[0-9]{4}|11[0-9]{4}|1801[0-9]{2}|1803[0-9]{2})$')) AS p,
           list_value(*COLUMNS('^t(05[0-9]{4}|1805[0-9]{2})$')) AS w,
           list_value(*COLUMNS('^t(02[0-9]{4}|04[0-9]{4}|0[6-9][0-9]{4}|10[0-9]{4}|1[2-6][0-9]{4}|18(0[02467-9]|[1-9][0-9])[0-9]{2})$')) AS o
    FROM survey_responses
), summary AS (
    SELECT tucaseid,
           CASE WHEN telfs >= 1 AND telfs < 3 THEN 'working' ELSE 'not working' END AS working,
           CASE WHEN tesex = 1 THEN 'male' ELSE 'female' END AS sex,
           CASE WHEN teage BETWEEN 15 AND 22 THEN 'young'
                WHEN teage BETWEEN 23 AND 55 THEN 'active' ELSE 'elder' END AS age,
           CASE WHEN list_count(p) = len(p) THEN list_sum(p) / 60.0 END AS primaryNeeds,
           CASE WHEN list_count(w) = len(w) THEN list_sum(w) / 60.0 END AS work,
           CASE WHEN list_count(o) = len(o) THEN list_sum(o) / 60.0 END AS other,
           telfs
    FROM lists
)
SELECT tucaseid, primaryNeeds, work, other FROM summary
