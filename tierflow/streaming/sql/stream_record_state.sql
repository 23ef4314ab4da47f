SELECT crash_record_id, count(*) AS deliveries, min(pulled_at) AS first_seen, max(pulled_at) AS last_seen,
       last(report_type ORDER BY pulled_at, delivery_id) AS report_type,
       first(i_injuries_total ORDER BY pulled_at, delivery_id) AS first_injuries,
       last(i_injuries_total ORDER BY pulled_at, delivery_id) AS current_injuries,
       coalesce(current_injuries > first_injuries, false) AS worsened
FROM deliveries
WHERE crash_record_id <> ''
GROUP BY crash_record_id
