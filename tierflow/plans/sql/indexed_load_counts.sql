WITH judged AS (
    SELECT pulled_at, crash_record_id,
           crash_record_id IS NULL OR (
               pulled_at = min(pulled_at) OVER (PARTITION BY crash_record_id)
               AND NOT EXISTS (FROM crash_bronze b WHERE b.crash_record_id = d.crash_record_id)) AS is_new
    FROM crash_deliveries d
), pulls AS (
    SELECT pulled_at, count(*) AS incoming_rows, count(*) FILTER (is_new) AS new_rows,
           count(*) FILTER (NOT is_new) AS dropped_rows, count(*) - count(crash_record_id) AS null_id_rows
    FROM judged GROUP BY pulled_at
)
SELECT pulled_at,
       ((SELECT count(*) FROM crash_bronze) + sum(new_rows) OVER (ORDER BY pulled_at) - new_rows)::BIGINT
           AS existing_rows,
       incoming_rows, new_rows, dropped_rows, null_id_rows
FROM pulls
