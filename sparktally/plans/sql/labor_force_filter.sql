-- Survey rows of people in the labor force.
SELECT * FROM survey_responses WHERE telfs <= 4
