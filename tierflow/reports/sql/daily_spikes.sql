WITH daily AS (
    SELECT day, count(*) AS records FROM curated WHERE day IS NOT NULL GROUP BY day
), looked_back AS (
    SELECT *, day - unnest(range(7, 57, 7))::INT AS earlier_day
    FROM daily WHERE day >= (SELECT min(day) + 56 FROM daily)
)
SELECT d.day AS crash_date, d.records AS crash_records, median(coalesce(e.records, 0)) AS expected,
       (crash_records - expected) / sqrt(greatest(expected, 1)) AS score,
       score >= 3 AND crash_records >= 1.5 * expected AS is_spike
FROM looked_back d LEFT JOIN daily e ON e.day = d.earlier_day
GROUP BY d.day, d.records
