-- Mean minutes and number of positive values of every activity column among eligible rows.
WITH eligible AS (
    SELECT COLUMNS('^t[0-9]{6}$') FROM survey_responses WHERE telfs <= 4
), long AS (
    UNPIVOT eligible ON COLUMNS(*) INTO NAME column_name VALUE minutes
), stats AS (
    SELECT column_name, avg(minutes) AS mean_minutes,
           count(*) FILTER (WHERE minutes > 0) AS n_positive
    FROM long GROUP BY column_name
), names AS (
    SELECT column_name FROM (DESCRIBE survey_responses)
    WHERE regexp_matches(column_name, '^t[0-9]{6}$')
)
SELECT n.column_name,
       CASE WHEN regexp_matches(n.column_name, '^t(01[0-9]{4}|03[0-9]{4}|11[0-9]{4}|1801[0-9]{2}|1803[0-9]{2})$') THEN 'primary'
            WHEN regexp_matches(n.column_name, '^t(05[0-9]{4}|1805[0-9]{2})$') THEN 'work'
            WHEN regexp_matches(n.column_name, '^t(02[0-9]{4}|04[0-9]{4}|0[6-9][0-9]{4}|10[0-9]{4}|1[2-6][0-9]{4}|18(0[02467-9]|[1-9][0-9])[0-9]{2})$') THEN 'other'
            ELSE 'none' END AS class,
       s.mean_minutes,
       coalesce(s.n_positive, 0)::BIGINT AS n_positive
FROM names n LEFT JOIN stats s USING (column_name)
