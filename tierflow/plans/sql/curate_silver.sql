SELECT half AS run_id, ingest_date, id AS group_id, crash_record_id,
       t_crash_date AS crash_timestamp, day AS crash_date,
       t_date_police_notified AS timestamp_police_notified,
       t_date_police_notified::DATE AS date_police_notified,
       crash_year, crash_month, i_crash_day_of_week AS crash_day_of_week, i_crash_hour AS crash_hour,
       report_type, crash_type, COLUMNS('^i_(injuries_.*|num_units|posted_speed_limit)$') AS "\1",
       n_latitude AS latitude, n_longitude AS longitude,
       location_type, coordinates[1] AS location_x, coordinates[2] AS location_y,
       computed_region_rpca_8um6, street_name
FROM curated
