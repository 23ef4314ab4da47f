WITH counted AS (
    SELECT ingest_date, column_name, value, count(*) AS n
    FROM (SELECT ingest_date, report_type, crash_type, collision_kind, weather, lighting, hit_and_run
          FROM crash_bronze)
         UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (ingest_date))))
    GROUP BY ALL
), sides AS (
    SELECT l.ingest_date, column_name, value,
           coalesce(sum(n) FILTER (c.ingest_date = l.ingest_date), 0) AS own,
           coalesce(sum(n) FILTER (c.ingest_date < l.ingest_date), 0) AS earlier
    FROM (SELECT DISTINCT ingest_date FROM crash_bronze) l JOIN counted c ON c.ingest_date <= l.ingest_date
    WHERE l.ingest_date > (SELECT min(ingest_date) FROM crash_bronze)
    GROUP BY ALL
), shares AS (
    SELECT *, own / sum(own) OVER same_load - earlier / sum(earlier) OVER same_load AS gain
    FROM sides WINDOW same_load AS (PARTITION BY ingest_date, column_name)
)
SELECT ingest_date, column_name, count(*) FILTER (earlier = 0) AS new_values,
       coalesce(sum(own) FILTER (earlier = 0), 0)::BIGINT AS new_value_rows, sum(abs(gain)) / 2 AS distance
FROM shares
GROUP BY ALL
