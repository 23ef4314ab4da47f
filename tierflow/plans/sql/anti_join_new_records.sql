SELECT delivery_id, pulled_at, crash_record_id, year(t_crash_date)::INT AS crash_year,
       CASE WHEN location IS NOT NULL THEN json_merge_patch('{}', to_json(location))::VARCHAR END AS location
FROM deliveries ANTI JOIN crash_bronze USING (crash_record_id)
