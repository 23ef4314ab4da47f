WITH incoming AS (
    SELECT pulled_at, regexp_replace(field, '^:@', '') AS column_name, 'string' AS incoming_type,
           count(DISTINCT (response_id, place)) FILTER (kind <> 'NULL') AS filled
    FROM feed_fields GROUP BY 1, 2
), stored AS (
    SELECT pulled_at, column_name, CASE column_type WHEN 'VARCHAR' THEN 'string' ELSE 'int' END AS stored_type
    FROM (SELECT DISTINCT pulled_at FROM feed_records), (DESCRIBE crash_bronze)
    WHERE column_name NOT IN ('crash_year', 'ingest_date')
)
SELECT pulled_at, column_name, incoming_type, stored_type,
       CASE WHEN stored_type IS NULL THEN 'added' WHEN incoming_type IS NULL THEN 'missing'
            WHEN incoming_type <> stored_type THEN 'type_changed' ELSE 'same' END AS status,
       coalesce(filled, 0) AS incoming_filled
FROM incoming FULL JOIN stored USING (pulled_at, column_name)
