SELECT run_id, mark_before, mark_after,
       (SELECT count(*) FROM first_sightings s WHERE s.run_no <= m.run_no) AS visible_rows,
       (SELECT count(*) FROM first_sightings s WHERE s.run_no = m.run_no AND is_kept) AS kept_rows,
       (SELECT count(*) FROM first_sightings s WHERE s.run_no <= m.run_no AND NOT is_kept) AS skipped_rows
FROM run_marks m
