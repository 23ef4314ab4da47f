WITH sorted AS (
    SELECT year(day)::INT AS year, report_type, count(*) FILTER (minutes >= 0) AS n,
           count(*) FILTER (minutes < 0) AS negative, list(minutes ORDER BY minutes) FILTER (minutes >= 0) AS ascending
    FROM (SELECT *, (epoch_ms(t_date_police_notified) - epoch_ms(t_crash_date)) / 60000 AS minutes FROM curated)
    WHERE minutes IS NOT NULL
    GROUP BY 1, 2
)
SELECT year AS crash_year, report_type, n AS lags, negative AS negative_lags, list_avg(ascending) AS mean_minutes,
       ascending[(50 * n + 99) // 100] AS p50_minutes, ascending[(90 * n + 99) // 100] AS p90_minutes,
       ascending[(99 * n + 99) // 100] AS p99_minutes
FROM sorted
