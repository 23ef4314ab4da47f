SELECT crash_record_id, location_type, len(coordinates)::INT AS coordinate_count,
       coordinates[1] AS location_x, coordinates[2] AS location_y,
       CASE WHEN location IS NULL THEN 'absent'
            WHEN location_x IS NULL OR location_y IS NULL THEN 'malformed'
            WHEN n_longitude IS NULL OR n_latitude IS NULL THEN 'unchecked'
            WHEN abs(location_x - n_longitude) <= 1e-7 AND abs(location_y - n_latitude) <= 1e-7 THEN 'match'
            WHEN abs(location_x - n_latitude) <= 1e-7 AND abs(location_y - n_longitude) <= 1e-7 THEN 'swapped'
            ELSE 'mismatch' END AS status
FROM curated
