SELECT id, report_type, crash_type, day AS crash_date,
       count(DISTINCT [crash_year, crash_month, i_crash_day_of_week]) AS variants, count(*) AS crash_records,
       CASE WHEN day IS NOT NULL THEN count(*) FILTER (
           [crash_year, crash_month, i_crash_day_of_week]
           IS DISTINCT FROM [year(day), month(day), dayofweek(day) + 1]) END AS wrong_rows
FROM curated
GROUP BY id, report_type, crash_type, day
HAVING variants > 1
