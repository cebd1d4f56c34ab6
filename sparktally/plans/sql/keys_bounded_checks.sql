-- Tests and image sizes of each set's members from -1000 to 1000.
WITH seen AS (
    SELECT set_name, CASE WHEN k BETWEEN -1000 AND 1000 THEN k END AS k FROM key_members
)
SELECT set_name,
       coalesce(bool_and(k > 0), true) AS all_positive,
       coalesce(bool_or(k % 1000 = 0), false) AS any_thousand,
       count(DISTINCT floor(k / 10.0)) AS n_images
FROM seen
GROUP BY set_name
