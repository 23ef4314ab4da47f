SELECT region, time_bucket(INTERVAL 6 HOUR, t_crash_date) - to_hours(back) AS window_start,
       count(*) AS crash_records, coalesce(sum(i_injuries_total), 0)::BIGINT AS injuries
FROM (SELECT *, unnest([0, 6, 12, 18]) AS back FROM curated WHERE t_crash_date IS NOT NULL)
GROUP BY ALL
