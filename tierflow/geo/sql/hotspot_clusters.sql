WITH RECURSIVE dense AS MATERIALIZED (
    SELECT [floor(n_longitude * 1024)::INT, floor(n_latitude * 1024)::INT] AS cell, count(*) AS records,
           coalesce(sum(i_injuries_total), 0) AS hurt
    FROM curated WHERE is_point GROUP BY 1
    QUALIFY records * count(*) OVER () >= 1.5 * sum(records) OVER ()
), touching AS MATERIALIZED (
    SELECT a.cell AS here, b.cell AS there
    FROM dense a JOIN dense b
      ON b.cell[1] BETWEEN a.cell[1] - 1 AND a.cell[1] + 1 AND abs(a.cell[2] - b.cell[2]) <= 1
), reached AS (
    SELECT cell, cell AS origin FROM dense
    UNION
    SELECT there, origin FROM reached JOIN touching ON here = cell WHERE origin < there
)
SELECT origin[1] AS cell_x, origin[2] AS cell_y, count(*) AS cells, sum(records)::BIGINT AS crash_records,
       sum(hurt)::BIGINT AS injuries
FROM dense JOIN (SELECT cell, min(origin) AS origin FROM reached GROUP BY cell) USING (cell)
GROUP BY origin
