WITH monthly AS (
    SELECT region, date_trunc('month', day)::DATE AS month_start, count(*) AS records,
           coalesce(sum(i_injuries_total), 0)::BIGINT AS hurt
    FROM curated WHERE day IS NOT NULL GROUP BY ALL
)
SELECT m.region, m.month_start, region_name, m.records AS crash_records, m.hurt AS injuries,
       coalesce(p.records, 0) AS prior_records, coalesce(p.hurt, 0) AS prior_injuries,
       m.records / p.records AS records_ratio,
       (sum(m.hurt) OVER (PARTITION BY m.region, year(m.month_start) ORDER BY m.month_start))::BIGINT
           AS injuries_ytd
FROM monthly m
LEFT JOIN monthly p
       ON p.region IS NOT DISTINCT FROM m.region AND p.month_start = m.month_start - INTERVAL 1 YEAR
LEFT JOIN region_outlines ON region_code = m.region
