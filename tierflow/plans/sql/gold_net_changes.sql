WITH synced AS (
    SELECT * FROM gold_states WHERE started_at < TIMESTAMP '2023-07-01'
    QUALIFY version = max(version) OVER (PARTITION BY id)
)
SELECT g.report_type, g.crash_type, g.crash_date,
       CASE WHEN s.id IS NULL THEN 'insert' ELSE 'update' END AS change_type,
       g.version - coalesce(s.version, 0) AS runs,
       s.crash_records AS records_before, g.crash_records AS records_after,
       s.injuries AS injuries_before, g.injuries AS injuries_after
FROM gold_states g LEFT JOIN synced s ON s.id = g.id
WHERE g.is_final AND g.started_at >= TIMESTAMP '2023-07-01'
