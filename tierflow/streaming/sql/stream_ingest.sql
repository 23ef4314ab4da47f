SELECT crash_record_id, pulled_at AS ingest_date, year(t_crash_date)::INT AS crash_year,
       i_crash_month AS crash_month, record ->> 'crash_date' AS crash_date,
       record ->> 'report_type' AS report_type, record ->> 'crash_type' AS crash_type,
       record ->> 'injuries_total' AS injuries_total
FROM feed_records
QUALIFY crash_record_id IS NULL
     OR row_number() OVER (PARTITION BY crash_record_id ORDER BY pulled_at, response_id, place) = 1
