SELECT crash_record_id, pulled_at AS ingest_date, year(t_crash_date)::INT AS crash_year,
       i_crash_month AS crash_month, record ->> 'crash_date' AS crash_date,
       record ->> 'date_police_notified' AS date_police_notified,
       record ->> 'report_type' AS report_type, record ->> 'crash_type' AS crash_type,
       record ->> 'injuries_total' AS injuries_total, record ->> 'injuries_fatal' AS injuries_fatal,
       record ->> 'num_units' AS num_units,
       record ->> '/:@computed_region_rpca_8um6' AS computed_region_rpca_8um6,
       record ->> 'work_zone' AS work_zone, record ->> 'location' AS location
FROM feed_records ANTI JOIN crash_bronze USING (crash_record_id)
QUALIFY crash_record_id IS NULL OR pulled_at = min(pulled_at) OVER (PARTITION BY crash_record_id)
