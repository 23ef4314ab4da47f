WITH judged AS (
    SELECT pulled_at, t_crash_date,
           coalesce(t_crash_date + INTERVAL 14 DAY < max(t_crash_date) OVER (
               ORDER BY pulled_at RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP), false) AS is_late
    FROM deliveries WHERE t_crash_date <= pulled_at
)
SELECT t_crash_date::DATE AS crash_date, count(*) FILTER (NOT is_late) AS on_time_rows,
       count(*) FILTER (is_late) AS late_rows, min(pulled_at) FILTER (is_late) AS first_late_pull
FROM judged
GROUP BY 1
