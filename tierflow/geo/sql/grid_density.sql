WITH shares AS (
    SELECT floor(n_longitude * 512)::INT + dx AS cell_x, floor(n_latitude * 512)::INT + dy AS cell_y,
           abs(dx) + abs(dy) AS steps, i_injuries_total
    FROM (SELECT *, unnest([-1, 0, 1]) AS dy
          FROM (SELECT *, unnest([-1, 0, 1]) AS dx FROM curated WHERE is_point))
)
SELECT cell_x, cell_y, count(*) FILTER (steps = 0) AS crash_records,
       coalesce(sum(i_injuries_total) FILTER (steps = 0), 0)::BIGINT AS injuries,
       sum(4 >> steps) / 16 AS density
FROM shares
GROUP BY ALL
