WITH listed AS (
    SELECT crash_record_id FROM crash_deliveries
    WHERE crash_record_id <> '' AND pulled_at = (SELECT min(pulled_at) FROM crash_deliveries)
),
sent AS (
    SELECT 'r1' AS run, crash_record_id, report_type, crash_type, t_crash_date, i_injuries_fatal, i_injuries_total
    FROM parsed_bronze
    UNION ALL
    SELECT 'r2', crash_record_id, report_type, crash_type, t_crash_date, i_injuries_fatal, i_injuries_total
    FROM deliveries ANTI JOIN crash_bronze USING (crash_record_id)
),
sums AS (
    SELECT report_type, crash_type, t_crash_date::DATE AS crash_date, run,
           count(*) AS records, sum(i_injuries_fatal) AS killed, sum(i_injuries_total) AS hurt
    FROM sent ANTI JOIN listed USING (crash_record_id)
    GROUP BY ALL
)
SELECT report_type, crash_type, crash_date, sum(records)::BIGINT AS crash_records,
       CASE WHEN count(killed) = count(*) THEN sum(killed) END::BIGINT AS fatalities,
       CASE WHEN count(hurt) = count(*) THEN sum(hurt) END::BIGINT AS injuries, max(run) AS run_id
FROM sums
GROUP BY ALL
