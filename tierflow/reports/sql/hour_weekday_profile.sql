SELECT d::INT AS weekday, h::INT AS hour, count(day) AS crash_records,
       crash_records / nullif(sum(crash_records) OVER (), 0) AS share,
       count(*) FILTER (i_injuries_total >= 0) AS known_records,
       count(*) FILTER (i_injuries_total > 0) AS injury_records,
       injury_records / nullif(known_records, 0) AS injury_rate
FROM (SELECT d, unnest(range(24)) AS h FROM range(1, 8) weekdays(d))
     LEFT JOIN curated ON dayofweek(day) + 1 = d AND hour(t_crash_date) = h
GROUP BY d, h
