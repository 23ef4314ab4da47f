WITH parts AS (
    SELECT report_type, crash_type, day,
           CASE WHEN day BETWEEN DATE '2023-10-01' AND DATE '2023-12-31' THEN 'fix' ELSE half END AS part,
           count(*) AS records, sum(i_injuries_fatal) AS killed, sum(i_injuries_total) AS hurt
    FROM curated GROUP BY ALL
)
SELECT report_type, crash_type, day AS crash_date, sum(records)::BIGINT AS crash_records,
       CASE WHEN count(killed) = count(*) THEN sum(killed) END::BIGINT AS fatalities,
       CASE WHEN count(hurt) = count(*) THEN sum(hurt) END::BIGINT AS injuries, max(part) AS run_id
FROM parts
GROUP BY report_type, crash_type, day
