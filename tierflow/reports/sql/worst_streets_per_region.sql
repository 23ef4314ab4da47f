WITH streets AS (
    SELECT region, crash_year, street, count(*) AS crash_records,
           coalesce(sum(i_injuries_total), 0)::BIGINT AS injuries
    FROM curated WHERE region IS NOT NULL AND crash_year IS NOT NULL AND street IS NOT NULL
    GROUP BY ALL
)
SELECT region, crash_year,
       (row_number() OVER (PARTITION BY region, crash_year
                           ORDER BY injuries DESC, crash_records DESC, street))::INT AS place,
       street, crash_records, injuries
FROM streets
QUALIFY place <= 5
