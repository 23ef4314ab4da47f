WITH fields AS (
    SELECT unnest(['crash_date', 'date_police_notified', 'report_type', 'crash_type', 'num_units',
                   'posted_speed_limit', 'injuries_total', 'injuries_fatal', 'injuries_incapacitating',
                   'injuries_non_incapacitating', 'injuries_reported_not_evident',
                   'injuries_no_indication', 'injuries_unknown']) AS field,
           crash_record_id, to_json(b) AS stored, to_json(d) AS delivered, pulled_at
    FROM crash_bronze b JOIN latest_deliveries d USING (crash_record_id)
)
SELECT DISTINCT crash_record_id, field, stored ->> field AS stored_value,
       delivered ->> field AS delivered_value, pulled_at
FROM fields
WHERE stored_value IS DISTINCT FROM delivered_value
