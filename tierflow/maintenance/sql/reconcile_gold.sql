WITH truth AS (
    SELECT id, sum(killed)::BIGINT AS true_fatalities, sum(hurt)::BIGINT AS true_injuries,
           arg_min(run_id, run_no) FILTER (killed IS NULL OR hurt IS NULL) AS first_null_run
    FROM run_sums GROUP BY id
)
SELECT report_type, crash_type, crash_date, crash_records, fatalities AS gold_fatalities, true_fatalities,
       injuries AS gold_injuries, true_injuries, first_null_run
FROM gold_states JOIN truth USING (id)
WHERE is_final AND (fatalities IS DISTINCT FROM true_fatalities OR injuries IS DISTINCT FROM true_injuries)
