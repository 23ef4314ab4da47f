SELECT crash_record_id, ingest_date, crash_date, report_type, crash_type, injuries_total,
       count(*) OVER same_id AS copies, count(DISTINCT ingest_date) OVER same_id AS loads
FROM crash_bronze
WHERE crash_record_id <> ''
WINDOW same_id AS (PARTITION BY crash_record_id)
QUALIFY row_number() OVER (
    same_id ORDER BY ingest_date, crash_date NULLS LAST, report_type NULLS LAST,
                     crash_type NULLS LAST, injuries_total NULLS LAST) = 1
UNION ALL
SELECT crash_record_id, ingest_date, crash_date, report_type, crash_type, injuries_total, 1, 1
FROM crash_bronze
WHERE coalesce(crash_record_id, '') = ''
