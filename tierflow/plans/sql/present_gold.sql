WITH halves AS (
    SELECT id, report_type, crash_type, day, half,
           CASE WHEN count(DISTINCT [crash_year]) = 1 THEN min(crash_year) ELSE year(day) END AS y,
           CASE WHEN count(DISTINCT [crash_month]) = 1 THEN min(crash_month) ELSE month(day) END AS m,
           CASE WHEN count(DISTINCT [i_crash_day_of_week]) = 1 THEN min(i_crash_day_of_week)
                ELSE dayofweek(day) + 1 END AS w,
           count(*) AS records, sum(i_injuries_fatal) AS killed, sum(i_injuries_total) AS hurt,
           max(ingest_date) AS latest
    FROM curated GROUP BY id, report_type, crash_type, day, half
)
SELECT id, report_type, crash_type, day AS crash_date,
       first(y ORDER BY half)::INT AS crash_year, first(m ORDER BY half)::INT AS crash_month,
       first(w ORDER BY half)::INT AS crash_day_of_week, sum(records)::BIGINT AS crash_records,
       CASE WHEN count(killed) = count(*) THEN sum(killed) END::BIGINT AS fatalities,
       CASE WHEN count(hurt) = count(*) THEN sum(hurt) END::BIGINT AS injuries,
       max(latest) AS ingest_date, max(half) AS run_id
FROM halves
GROUP BY id, report_type, crash_type, day
