SELECT year(t_crash_date)::INT AS crash_year, i_crash_month AS crash_month, count(*) AS stored_rows,
       count(DISTINCT crash_record_id) AS distinct_ids, count(*) - count(crash_record_id) AS null_ids,
       count(location) AS located_rows, (SELECT max(pulled_at) FROM crash_deliveries) AS ingest_date
FROM deliveries
GROUP BY 1, 2
