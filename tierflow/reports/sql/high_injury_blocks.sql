WITH blocks AS (
    SELECT street, block, count(*) AS crash_records,
           (sum(greatest(i_injuries_fatal, 0)) + sum(greatest(i_injuries_incapacitating, 0)))::BIGINT AS harm
    FROM curated WHERE street IS NOT NULL AND i_street_no >= 0
    GROUP BY ALL HAVING harm > 0
)
SELECT *, row_number() OVER worst_first AS place,
       sum(harm) OVER worst_first / sum(harm) OVER () AS cumulative_share,
       sum(harm) OVER worst_first - harm < sum(harm) OVER () / 2 AS in_network
FROM blocks
WINDOW worst_first AS (ORDER BY harm DESC, street, block)
