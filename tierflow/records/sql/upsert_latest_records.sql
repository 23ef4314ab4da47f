SELECT crash_record_id, ingest_date, crash_date, report_type, crash_type, injuries_total, injuries_fatal,
       'kept' AS action
FROM crash_bronze ANTI JOIN latest_deliveries USING (crash_record_id)
UNION ALL
SELECT crash_record_id, pulled_at, crash_date, report_type, crash_type, injuries_total, injuries_fatal,
       CASE WHEN crash_record_id IN (SELECT crash_record_id FROM crash_bronze) THEN 'updated' ELSE 'inserted' END
FROM latest_deliveries
