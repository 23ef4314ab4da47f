SELECT half AS run_id, count(*) AS stored_rows, count(DISTINCT id) AS groups,
       max(ingest_date) AS latest_ingest_date
FROM curated
GROUP BY half
