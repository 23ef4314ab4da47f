WITH dated AS (
    SELECT date_trunc('month', day)::DATE AS month_start, date_trunc('month', ingest_date)::DATE AS landed
    FROM curated WHERE day IS NOT NULL
), listed AS (
    SELECT month_start, date_diff('month', month_start, max(landed) OVER ())::INT AS age,
           date_diff('month', month_start, landed) AS delay
    FROM dated
    QUALIFY month_start BETWEEN min(landed) OVER () AND max(landed) OVER ()
), growth AS (
    SELECT k, coalesce(count(*) FILTER (delay <= k + 1) / nullif(count(*) FILTER (delay <= k), 0), 1) AS f
    FROM (SELECT delay, unnest(range(age)) AS k FROM listed) GROUP BY k
), months AS (
    SELECT month_start, age, count(*) AS reported,
           coalesce((SELECT product(f) FROM growth WHERE k >= age), 1) AS factor
    FROM listed GROUP BY month_start, age
)
SELECT *, reported * factor AS expected_final
FROM months
