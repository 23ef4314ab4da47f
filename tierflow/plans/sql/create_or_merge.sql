SELECT id, report_type, crash_type, day AS crash_date, count(*) AS crash_records,
       sum(i_injuries_fatal)::BIGINT AS fatalities, sum(i_injuries_total)::BIGINT AS injuries,
       max(ingest_date) AS ingest_date, max(half) AS run_id
FROM curated
GROUP BY 1, 2, 3, 4
