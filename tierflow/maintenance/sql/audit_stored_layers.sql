SELECT date_trunc('month', day)::DATE AS month_start, count(*) AS bronze_rows, count(run_id) AS silver_rows,
       count(*) FILTER (present_state = 'SUCCESS') AS gold_records,
       bronze_rows - silver_rows AS awaiting_curation, silver_rows - gold_records AS never_presented,
       coalesce(sum(i_injuries_total) FILTER (present_state IS DISTINCT FROM 'SUCCESS'), 0)::BIGINT
           AS missing_injuries
FROM run_rows
GROUP BY 1
