WITH shown AS (
    SELECT *, coalesce((SELECT max(visible_at) FROM load_parts p
                        WHERE p.ingest_date = b.ingest_date AND from_date <= coalesce(b.crash_date, '')),
                       ingest_date) AS shown_at
    FROM parsed_bronze b
),
marks AS (
    SELECT *, lag(mark_after) OVER (ORDER BY run_no) AS mark_before
    FROM (SELECT *, (SELECT max(ingest_date) FROM shown WHERE shown_at <= started_at) AS mark_after FROM runs)
)
SELECT coalesce(run_id, 'repair') AS run_id, ingest_date, crash_record_id,
       t_crash_date AS crash_timestamp, i_injuries_total AS injuries_total
FROM shown LEFT JOIN marks
  ON shown_at <= started_at AND ingest_date > coalesce(mark_before, '-infinity')
WHERE ingest_date <= (SELECT max(mark_after) FROM marks)
