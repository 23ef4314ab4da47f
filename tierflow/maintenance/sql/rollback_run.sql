WITH withdrawn AS (
    SELECT * FROM run_sums
    WHERE run_no = (SELECT max(run_no) FROM runs WHERE started_at < TIMESTAMP '2024-06-01')
)
SELECT w.report_type, w.crash_type, w.crash_date,
       CASE WHEN count(o.id) = 0 THEN 'deleted' ELSE 'restated' END AS action, w.records AS removed_records,
       sum(o.records)::BIGINT AS crash_records,
       CASE WHEN count(o.killed) = count(*) THEN sum(o.killed) END::BIGINT AS fatalities,
       CASE WHEN count(o.hurt) = count(*) THEN sum(o.hurt) END::BIGINT AS injuries,
       arg_max(o.run_id, o.run_no) AS run_id
FROM withdrawn w LEFT JOIN run_sums o ON o.id = w.id AND o.run_no <> w.run_no
GROUP BY w.report_type, w.crash_type, w.crash_date, w.records
