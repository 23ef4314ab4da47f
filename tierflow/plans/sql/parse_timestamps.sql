SELECT crash_record_id, t_crash_date AS crash_timestamp, t_date_police_notified AS timestamp_police_notified
FROM curated
