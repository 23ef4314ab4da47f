WITH per_pull AS (
    SELECT *, [crash_date, report_type, crash_type, injuries_total, injuries_fatal] AS content
    FROM crash_deliveries
    WHERE crash_record_id <> ''
    QUALIFY delivery_id = max(delivery_id) OVER (PARTITION BY crash_record_id, pulled_at)
), starts AS (
    SELECT * FROM per_pull
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY crash_record_id ORDER BY pulled_at)
)
SELECT crash_record_id, (row_number() OVER in_order)::INT AS version, pulled_at AS valid_from,
       lead(pulled_at) OVER in_order AS valid_to,
       crash_date, report_type, crash_type, injuries_total, injuries_fatal
FROM starts
WINDOW in_order AS (PARTITION BY crash_record_id ORDER BY pulled_at)
