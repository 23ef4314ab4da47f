WITH graded AS (
    SELECT i_posted_speed_limit AS posted_speed_limit,
           CASE WHEN i_injuries_fatal > 0 THEN 'fatal'
                WHEN i_injuries_incapacitating > 0 THEN 'severe'
                WHEN i_injuries_non_incapacitating > 0 OR i_injuries_reported_not_evident > 0 THEN 'slight'
                WHEN i_injuries_fatal = 0 AND i_injuries_incapacitating = 0
                     AND i_injuries_non_incapacitating = 0 AND i_injuries_reported_not_evident = 0 THEN 'unhurt'
           END AS worst
    FROM curated
)
SELECT posted_speed_limit, count(*) AS crash_records, count(*) FILTER (worst = 'fatal') AS fatal_records,
       count(*) FILTER (worst = 'severe') AS severe_records, count(*) FILTER (worst = 'slight') AS slight_records,
       count(*) FILTER (worst = 'unhurt') AS unhurt_records, count(*) - count(worst) AS unknown_records,
       (fatal_records + severe_records) / crash_records AS fatal_or_severe_rate
FROM graded
GROUP BY posted_speed_limit
