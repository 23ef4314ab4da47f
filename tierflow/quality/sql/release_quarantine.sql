WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, * FROM crash_bronze
),
sent AS (
    SELECT row_no, crash_record_id, ingest_date, field, raw,
           CASE WHEN field LIKE '%date%' THEN 'time' WHEN field LIKE '%itude' THEN 'number' ELSE 'int' END AS kind
    FROM (UNPIVOT numbered
          ON COLUMNS('^(crash_(date|day_of_week|hour)|date_police_notified|num_units|posted_speed_limit|injuries_.*|.*itude)$')
          INTO NAME field VALUE raw)
),
editions AS (
    SELECT *, false AS is_mended, raw AS written FROM sent
    UNION ALL
    SELECT *, true,
           CASE WHEN raw IN ('', 'n/a') THEN NULL
                WHEN kind = 'time' THEN replace(raw, ' ', 'T') || if(length(raw) = 19, '.000', '')
                WHEN kind = 'int' THEN regexp_replace(raw, '\.0\s*$', '')
                ELSE replace(raw, ',', '.') END
    FROM sent
),
parsed AS (
    SELECT *,
           try_strptime(regexp_extract(written, '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}$'),
                        '%Y-%m-%dT%H:%M:%S.%g')::TIMESTAMP AS as_time,
           try_cast(regexp_extract(written, '^\s*([+-]?\d+)\s*$', 1) AS INT) AS as_int,
           try_cast(regexp_extract(written, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE) AS as_number,
           written IS NOT NULL AND CASE kind WHEN 'time' THEN as_time IS NULL WHEN 'int' THEN as_int IS NULL
                                             ELSE as_number IS NULL END AS fails,
           NOT bool_or(fails) OVER (PARTITION BY row_no, is_mended) AND is_mended AS passes
    FROM editions
)
SELECT crash_record_id, ingest_date,
       count_if(fails AND NOT is_mended)::INT AS failed_before, count_if(fails AND is_mended)::INT AS failed_after,
       bool_or(passes) AS released,
       max(as_time) FILTER (passes AND field = 'crash_date') AS crash_timestamp,
       max(as_int) FILTER (passes AND field = 'injuries_total') AS injuries_total,
       max(as_number) FILTER (passes AND field = 'latitude') AS latitude,
       max(as_number) FILTER (passes AND field = 'longitude') AS longitude
FROM parsed
GROUP BY row_no, crash_record_id, ingest_date
HAVING failed_before > 0
