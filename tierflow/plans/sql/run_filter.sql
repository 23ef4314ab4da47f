SELECT half AS run_id, ingest_date, id AS group_id, crash_record_id
FROM curated
WHERE half = 'r2'
