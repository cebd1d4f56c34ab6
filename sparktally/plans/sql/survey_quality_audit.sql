-- Per respondent id: rows, distinct versions, any null field, and full-day diaries.
WITH flagged AS (
    SELECT tucaseid,
           list_value(*COLUMNS('^t[0-9]{6}$')) AS acts,
           list_value(*COLUMNS(lambda c: c <> 'tucaseid')) AS fields
    FROM survey_responses
), per_row AS (
    SELECT tucaseid,
           tucaseid IS NULL OR list_count(fields) < len(fields) AS has_null,
           list_count(acts) = len(acts) AND list_sum(acts) = 1440 AS minutes_ok
    FROM flagged
), versions AS (
    SELECT tucaseid, count(*) AS n_versions FROM (SELECT DISTINCT * FROM survey_responses)
    GROUP BY tucaseid
)
SELECT p.tucaseid, count(*)::BIGINT AS n_rows, any_value(v.n_versions)::BIGINT AS n_versions,
       bool_or(p.has_null) AS has_null, bool_and(p.minutes_ok) AS minutes_ok
FROM per_row p JOIN versions v USING (tucaseid)
GROUP BY p.tucaseid
