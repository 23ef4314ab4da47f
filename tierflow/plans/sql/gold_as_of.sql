SELECT report_type, crash_type, crash_date, crash_records, fatalities, injuries, run_id
FROM gold_states
WHERE started_at <= TIMESTAMP '2024-06-01'
QUALIFY version = max(version) OVER (PARTITION BY id)
