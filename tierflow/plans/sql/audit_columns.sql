WITH landed AS (
    SELECT crash_record_id, ingest_date FROM crash_bronze
    UNION ALL
    SELECT crash_record_id,
           (SELECT coalesce(max(ingest_date), '2024-01-01') FROM crash_bronze) + INTERVAL 1 MICROSECOND
    FROM crash_deliveries ANTI JOIN crash_bronze USING (crash_record_id)
)
SELECT crash_record_id, ingest_date, run_id
FROM landed LEFT JOIN runs
  ON ingest_date <= started_at AND ingest_date > coalesce(previous_start, '-infinity')
