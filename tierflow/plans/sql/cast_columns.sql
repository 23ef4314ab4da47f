SELECT crash_record_id, COLUMNS('^i_(crash_.*|injuries_.*|num_units|posted_speed_limit)$') AS "\1",
       n_latitude AS latitude, n_longitude AS longitude
FROM curated
