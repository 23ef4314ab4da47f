SELECT crash_year, crash_month,
       count(*) FILTER (ingest_date < TIMESTAMP '2024-01-01') AS rows_at_registration,
       count(*) AS rows_now, max(ingest_date) AS latest_ingest_date
FROM crash_bronze
GROUP BY ALL
