WITH counted AS (
    SELECT column_name, value, count(*) AS n
    FROM (SELECT * EXCLUDE (ingest_date, crash_year, crash_month) FROM crash_bronze)
         UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT column_name, coalesce(max(n) FILTER (value IS NULL), 0) AS null_rows,
       coalesce(max(n) FILTER (value = ''), 0) AS empty_rows, count(value) AS distinct_values,
       min(length(value))::INT AS min_length, max(length(value))::INT AS max_length,
       first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_rows
FROM (DESCRIBE crash_bronze) LEFT JOIN counted USING (column_name)
WHERE column_type = 'VARCHAR'
GROUP BY column_name
