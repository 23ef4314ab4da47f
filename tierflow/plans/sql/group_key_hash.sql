SELECT DISTINCT report_type, crash_type, day AS crash_date, id AS group_id
FROM curated
