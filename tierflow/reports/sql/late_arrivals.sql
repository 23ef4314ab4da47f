SELECT date_trunc('month', day)::DATE AS month_start,
       greatest(date_diff('month', day, ingest_date::DATE), 0)::INT AS months_late, count(*) AS arrived,
       (sum(arrived) OVER (PARTITION BY month_start ORDER BY months_late))::BIGINT AS arrived_so_far,
       arrived_so_far / sum(arrived) OVER (PARTITION BY month_start) AS share_so_far
FROM curated
WHERE day IS NOT NULL
GROUP BY 1, 2
