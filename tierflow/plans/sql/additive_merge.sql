SELECT street_name, block, date_trunc('month', day)::DATE AS month_start, count(*) AS crash_records,
       sum(i_injuries_fatal)::BIGINT AS fatalities, sum(i_injuries_total)::BIGINT AS injuries,
       max(ingest_date) AS ingest_date, max(half) AS run_id,
       CASE WHEN max(half) = 'r1' THEN 'kept' WHEN min(half) = 'r2' THEN 'inserted'
            ELSE 'updated' END AS action
FROM curated
GROUP BY 1, 2, 3
