SELECT pulled_at, crash_record_id, record ->> '/:@computed_region_rpca_8um6' AS computed_region_rpca_8um6
FROM feed_records
