SELECT id, report_type, crash_type, crash_date, crash_records, fatalities, injuries, ingest_date, run_id
FROM gold_states
WHERE is_final
