SELECT run_id, coalesce(sum(records), 0)::BIGINT AS silver_rows,
       count(*) FILTER (version = 1) AS num_inserted_rows,
       count(*) FILTER (version > 1) AS num_updated_rows, count(version) AS num_affected_rows
FROM job_runs LEFT JOIN gold_states USING (run_id)
GROUP BY run_id
