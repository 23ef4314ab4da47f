WITH checked AS (
    SELECT crash_record_id, ingest_date, to_json(p) AS fields,
           unnest(['t_crash_date', 't_date_police_notified', 'i_crash_day_of_week', 'i_crash_hour',
                   'i_num_units', 'i_posted_speed_limit', 'i_injuries_total', 'i_injuries_fatal',
                   'i_injuries_incapacitating', 'i_injuries_non_incapacitating',
                   'i_injuries_reported_not_evident', 'i_injuries_no_indication', 'i_injuries_unknown',
                   'n_latitude', 'n_longitude']) AS parsed_name
    FROM parsed_bronze p
)
SELECT crash_record_id, ingest_date, parsed_name[3:] AS column_name, fields ->> column_name AS raw_value,
       CASE parsed_name[1] WHEN 't' THEN 'timestamp' WHEN 'i' THEN 'int' ELSE 'double' END AS expected
FROM checked
WHERE (fields ->> parsed_name) IS NULL AND raw_value IS NOT NULL
