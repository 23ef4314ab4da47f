SELECT *, (row_number() OVER (stratum ORDER BY sha1(crash_record_id)))::INT AS draw_no,
       count(*) OVER stratum AS stratum_ids, stratum_ids / least(stratum_ids, 20) AS weight
FROM (SELECT DISTINCT ingest_date, crash_type, crash_record_id FROM crash_bronze WHERE crash_record_id <> '')
WINDOW stratum AS (PARTITION BY ingest_date, crash_type)
QUALIFY draw_no <= 20
