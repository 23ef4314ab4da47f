SELECT 'preview' AS run_id, ingest_date, id AS group_id, crash_record_id, day AS crash_date,
       t_date_police_notified::DATE AS date_police_notified,
       i_crash_day_of_week AS crash_day_of_week, i_crash_hour AS crash_hour, report_type, crash_type,
       COLUMNS('^i_(injuries_.*|num_units|posted_speed_limit)$') AS "\1",
       n_latitude AS latitude, n_longitude AS longitude,
       CASE WHEN location IS NOT NULL
            THEN json_merge_patch('{}', json_object('type', location_type, 'coordinates', coordinates))::VARCHAR
       END AS location,
       computed_region_rpca_8um6, street_name, street_no, collision_kind, weather, lighting, hit_and_run,
       remarks, legacy_report_no, crash_year, crash_month,
       t_crash_date AS crash_timestamp, t_date_police_notified AS timestamp_police_notified
FROM curated
