SELECT crash_record_id, day AS crash_date, t_date_police_notified::DATE AS date_police_notified
FROM curated
