SELECT grouping(crash_year, report_type, crash_type)::INT AS level, crash_year, report_type, crash_type,
       count(*) AS crash_records, sum(i_injuries_fatal)::BIGINT AS fatalities,
       sum(i_injuries_total)::BIGINT AS injuries
FROM curated
GROUP BY CUBE (crash_year, report_type, crash_type)
HAVING crash_records > 0
