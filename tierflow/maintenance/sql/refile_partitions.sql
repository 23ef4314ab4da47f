SELECT crash_year AS from_year, crash_month AS from_month, year(day)::INT AS to_year,
       month(day)::INT AS to_month, count(*) AS moved_rows
FROM curated
WHERE day IS NOT NULL AND (from_year IS DISTINCT FROM to_year OR from_month IS DISTINCT FROM to_month)
GROUP BY ALL
