WITH pulls AS (
    SELECT pulled_at, count(*) FILTER (crash_record_id IS NULL OR pulled_at = first_pull) AS new_rows
    FROM (SELECT *, min(pulled_at) OVER (PARTITION BY crash_record_id) AS first_pull FROM crash_deliveries)
    GROUP BY pulled_at
)
SELECT pulled_at, existing_rows = 0 AS first_load, existing_rows, new_rows
FROM (SELECT *, (sum(new_rows) OVER (ORDER BY pulled_at) - new_rows)::BIGINT AS existing_rows FROM pulls)
