WITH edges AS (
    SELECT region_code, unnest(outline) AS a, unnest(outline[2:] || outline[:1]) AS b
    FROM region_outlines
    WHERE len(outline) >= 4 AND list_count([c.longitude + c.latitude FOR c IN outline]) = len(outline)
), positions AS (
    SELECT DISTINCT n_longitude AS x, n_latitude AS y FROM curated WHERE is_point
), inside AS (
    SELECT x, y, region_code
    FROM positions JOIN edges ON y >= least(a.latitude, b.latitude) AND y < greatest(a.latitude, b.latitude)
    WHERE x < a.longitude + (b.longitude - a.longitude) * (y - a.latitude) / (b.latitude - a.latitude)
    GROUP BY ALL HAVING count(*) & 1 = 1
)
SELECT crash_record_id, n_latitude AS latitude, n_longitude AS longitude, region AS stored_region, found_region
FROM curated
LEFT JOIN (SELECT x, y, min(region_code) AS found_region FROM inside GROUP BY ALL)
       ON x = n_longitude AND y = n_latitude
WHERE is_point AND region IS DISTINCT FROM found_region
