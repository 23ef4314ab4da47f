SELECT crash_year, crash_month, count(*) AS stored_rows, count(DISTINCT ingest_date) AS loads
FROM crash_bronze
GROUP BY ALL
