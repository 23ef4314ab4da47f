WITH daily AS (
    SELECT region, day, count(*) AS records, coalesce(sum(i_injuries_total), 0)::BIGINT AS hurt
    FROM curated WHERE day IS NOT NULL GROUP BY ALL
)
SELECT d.region, d.day AS crash_date, d.records AS crash_records, d.hurt AS injuries,
       (sum(e.records) FILTER (e.day > d.day - 7))::BIGINT AS records_7d,
       sum(e.records)::BIGINT AS records_28d, sum(e.hurt)::BIGINT AS injuries_28d
FROM daily d JOIN daily e ON e.region IS NOT DISTINCT FROM d.region AND e.day BETWEEN d.day - 27 AND d.day
GROUP BY ALL
