WITH reach AS (
    SELECT *, max(run_no) FILTER (present_state = 'SUCCESS') OVER (ORDER BY run_no) AS applied_through,
           min(run_no) FILTER (present_state = 'SUCCESS') OVER (ORDER BY run_no DESC) AS applier
    FROM runs
)
SELECT run_id,
       (SELECT count(*) FROM run_rows s WHERE s.run_no = r.run_no) AS curated_rows,
       (SELECT a.run_id FROM runs a WHERE a.run_no = r.applier) AS applied_by,
       (SELECT count(DISTINCT id) FROM run_rows s WHERE s.run_no <= r.applied_through) AS gold_rows,
       (SELECT count(*) FROM run_rows s WHERE s.run_no <= r.applied_through) AS gold_records
FROM reach r
