SELECT run_id, id, CASE WHEN version = 1 THEN 'insert' ELSE 'update_postimage' END AS change_type,
       crash_records, fatalities, injuries
FROM gold_states
UNION ALL
SELECT later.run_id, id, 'update_preimage', earlier.crash_records, earlier.fatalities, earlier.injuries
FROM gold_states later JOIN gold_states earlier USING (id)
WHERE later.version = earlier.version + 1
