SELECT crash_record_id, ingest_date
FROM crash_bronze
WHERE ingest_date >= TIMESTAMP '2024-01-01'
