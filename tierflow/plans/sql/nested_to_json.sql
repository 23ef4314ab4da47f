SELECT delivery_id,
       CASE WHEN location IS NOT NULL THEN json_merge_patch('{}', to_json(location))::VARCHAR END AS location
FROM crash_deliveries
