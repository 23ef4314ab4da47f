SELECT field, count(*) FILTER (kind = 'VARCHAR') AS string_values,
       count(*) FILTER (kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS number_values,
       count(*) FILTER (kind = 'BOOLEAN') AS boolean_values,
       count(*) FILTER (kind IN ('OBJECT', 'ARRAY')) AS nested_values,
       count(*) FILTER (kind = 'NULL') AS null_values,
       (SELECT count(*) FROM feed_records) - count(*) AS absent,
       min(pulled_at) AS first_pull, max(pulled_at) AS last_pull
FROM feed_fields
GROUP BY field
