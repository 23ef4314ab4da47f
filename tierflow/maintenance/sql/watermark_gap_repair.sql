SELECT crash_record_id, ingest_date, run_id AS missed_by, mark_before AS mark,
       t_crash_date AS crash_timestamp, i_injuries_total AS injuries_total
FROM first_sightings
WHERE NOT is_kept
