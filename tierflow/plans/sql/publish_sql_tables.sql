WITH layers AS (
    SELECT 'silver' AS layer, (SELECT count(*) FROM crash_bronze) AS table_rows,
           ['run_id', 'ingest_date', 'group_id']
           || (SELECT list(column_name) FROM (DESCRIBE crash_bronze) WHERE column_name <> 'ingest_date')
           || ['crash_timestamp', 'timestamp_police_notified'] AS names
    UNION ALL
    SELECT 'gold', (SELECT count(DISTINCT id) FROM curated),
           ['id', 'report_type', 'crash_type', 'crash_date', 'crash_year', 'crash_month',
            'crash_day_of_week', 'crash_records', 'fatalities', 'injuries', 'ingest_date', 'run_id']
)
SELECT layer, name AS column_name, list_position(names, name)::INT AS position,
       CASE WHEN name SIMILAR TO 'ingest_date|.*timestamp.*' THEN 'timestamp'
            WHEN name IN ('crash_date', 'date_police_notified') THEN 'date'
            WHEN name SIMILAR TO 'crash_(year|month|day_of_week|hour)|num_units|posted_speed_limit|injuries_.*' THEN 'int'
            WHEN name IN ('latitude', 'longitude') THEN 'double'
            WHEN name = 'location' THEN 'struct'
            WHEN name IN ('crash_records', 'fatalities', 'injuries') THEN 'bigint'
            ELSE 'string' END AS data_type,
       table_rows
FROM (SELECT *, unnest(names) AS name FROM layers)
