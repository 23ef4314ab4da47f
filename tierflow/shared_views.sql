-- Views that the statements in the sql folders share. DuckDB evaluates only those that are used.
WITH
-- Bronze with every raw column, and beside it t_<name>, i_<name> or n_<name> for its parsed value.
parsed_bronze AS (
    SELECT
        *,
        try_strptime(
            regexp_extract(COLUMNS('^(crash_date|date_police_notified)$'),
                           '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}$'),
            '%Y-%m-%dT%H:%M:%S.%g')::TIMESTAMP AS "t_\1",
        try_cast(
            regexp_extract(
                COLUMNS('^(injuries_.*|crash_day_of_week|crash_hour|num_units|posted_speed_limit|street_no)$'),
                '^\s*([+-]?\d+)\s*$', 1) AS INT) AS "i_\1",
        try_cast(
            regexp_extract(COLUMNS('^(latitude|longitude)$'),
                           '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE) AS "n_\1"
    FROM crash_bronze
),
curated AS (
    SELECT
        *,
        t_crash_date::DATE AS day,
        sha1(json_merge_patch('{}', json_object(
            'report_type', report_type, 'crash_type', crash_type, 'crash_date', day))::VARCHAR) AS id,
        computed_region_rpca_8um6 AS region,
        nullif(upper(trim(street_name, ' ')), '') AS street,
        floor(i_street_no / 100)::INT AS block,
        coalesce(abs(n_latitude) <= 90 AND abs(n_longitude) <= 180
                 AND (n_latitude <> 0 OR n_longitude <> 0), false) AS is_point,
        CASE WHEN json_valid(location) THEN location::JSON END AS location_sent,
        -- DuckDB reads the first of two equal field names, so all but the last are taken out.
        json_keys(location_sent) AS location_names,
        json_extract(location_sent, '$.*') AS location_values,
        to_json(map_from_entries([(name, location_values[n]) FOR name, n IN location_names
                                  IF name NOT IN location_names[n + 1:]])) AS location_json,
        location_json ->> '$.type' AS location_type,
        CASE WHEN json_type(location_json, '$.coordinates') = 'ARRAY'
              AND list_has_all(['BIGINT', 'UBIGINT', 'DOUBLE'], json_type(location_json, '$.coordinates[*]'))
             THEN (location_json -> '$.coordinates')::DOUBLE[] END AS coordinates,
        CASE WHEN ingest_date < TIMESTAMP '2024-01-01' THEN 'r1' ELSE 'r2' END AS half
    FROM parsed_bronze
),
deliveries AS (
    SELECT
        *,
        try_strptime(regexp_extract(crash_date, '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}$'),
                     '%Y-%m-%dT%H:%M:%S.%g')::TIMESTAMP AS t_crash_date,
        try_cast(regexp_extract(COLUMNS('^(injuries_total|injuries_fatal|crash_month)$'),
                                '^\s*([+-]?\d+)\s*$', 1) AS INT) AS "i_\1"
    FROM crash_deliveries
),
latest_deliveries AS (
    SELECT * FROM deliveries
    WHERE crash_record_id <> ''
    QUALIFY row_number() OVER (PARTITION BY crash_record_id ORDER BY pulled_at DESC, delivery_id DESC) = 1
),

-- The feed: answers that hold an array, the objects in those, and the fields of these.
feed_arrays AS (
    SELECT *, CASE WHEN status = 200 AND json_valid(body)
                   THEN CASE WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]') END END AS items
    FROM feed_responses
),
feed_records AS (
    SELECT
        pulled_at, response_id, place,
        json_keys(sent) AS sent_names,
        json_extract(sent, '$.*') AS sent_values,
        to_json(map_from_entries([(name, sent_values[n]) FOR name, n IN sent_names
                                  IF name NOT IN sent_names[n + 1:]])) AS record,
        record ->> 'crash_record_id' AS crash_record_id,
        try_strptime(regexp_extract(record ->> 'crash_date', '^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}$'),
                     '%Y-%m-%dT%H:%M:%S.%g')::TIMESTAMP AS t_crash_date,
        try_cast(regexp_extract(record ->> 'crash_month', '^\s*([+-]?\d+)\s*$', 1) AS INT) AS i_crash_month
    FROM (SELECT pulled_at, response_id, unnest(items) AS sent, generate_subscripts(items, 1) AS place
          FROM feed_arrays)
    WHERE json_type(sent) = 'OBJECT'
),
feed_fields AS (
    SELECT r.pulled_at, r.response_id, r.place, f.key AS field, f.type AS kind
    FROM feed_records r, json_each(r.record) f
),

-- Runs: each bronze row with the first run to start at or after its stamp, and gold after each run.
runs AS (
    SELECT *, row_number() OVER (ORDER BY started_at, run_id) AS run_no,
           lag(started_at) OVER (ORDER BY started_at, run_id) AS previous_start
    FROM job_runs
),
run_rows AS (
    SELECT c.*, r.run_id, r.run_no, r.started_at, r.present_state
    FROM curated c LEFT JOIN runs r
      ON c.ingest_date <= r.started_at AND c.ingest_date > coalesce(r.previous_start, '-infinity')
),
run_sums AS (
    SELECT id, report_type, crash_type, day AS crash_date, run_id, run_no, started_at,
           count(*) AS records, sum(i_injuries_fatal)::BIGINT AS killed,
           sum(i_injuries_total)::BIGINT AS hurt, max(ingest_date) AS ingest_date
    FROM run_rows WHERE run_id IS NOT NULL
    GROUP BY ALL
),
gold_states AS (
    SELECT *,
           row_number() OVER so_far AS version,
           lead(run_no) OVER so_far IS NULL AS is_final,
           (sum(records) OVER so_far)::BIGINT AS crash_records,
           CASE WHEN bool_and(killed IS NOT NULL) OVER so_far THEN sum(killed) OVER so_far END::BIGINT AS fatalities,
           CASE WHEN bool_and(hurt IS NOT NULL) OVER so_far THEN sum(hurt) OVER so_far END::BIGINT AS injuries
    FROM run_sums
    WINDOW so_far AS (PARTITION BY id ORDER BY run_no)
),

-- The high-water mark: when each row showed, and each run's mark.
visible_rows AS (
    SELECT c.*, coalesce(l.committed_at, c.ingest_date) AS visible_at
    FROM curated c LEFT JOIN bronze_loads l USING (ingest_date)
),
run_marks AS (
    SELECT *, lag(mark_after) OVER (ORDER BY run_no) AS mark_before
    FROM (SELECT *, (SELECT max(ingest_date) FROM visible_rows WHERE visible_at <= started_at) AS mark_after
          FROM runs)
),
first_sightings AS (
    SELECT v.*, m.run_id, m.run_no, m.mark_before, coalesce(v.ingest_date > m.mark_before, true) AS is_kept
    FROM visible_rows v JOIN run_marks m
      ON v.visible_at <= m.started_at AND v.visible_at > coalesce(m.previous_start, '-infinity')
),

-- Rows with different ids that lie within 30 minutes and 50 metres of each other.
sightings AS (
    SELECT DISTINCT crash_record_id, t_crash_date AS seen_at,
           radians(n_latitude) AS lat, radians(n_longitude) AS lon
    FROM curated WHERE is_point AND crash_record_id <> '' AND t_crash_date IS NOT NULL
),
near_rows AS (
    SELECT a.crash_record_id AS id_a, b.crash_record_id AS id_b,
           2 * 6371000 * asin(least(1, sqrt(
               sin((b.lat - a.lat) / 2) ^ 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ^ 2))) AS metres,
           abs(epoch_ms(a.seen_at) - epoch_ms(b.seen_at)) / 60000 AS minutes
    FROM sightings a JOIN sightings b
      ON b.seen_at BETWEEN a.seen_at - INTERVAL 30 MINUTE AND a.seen_at + INTERVAL 30 MINUTE
    WHERE id_a < id_b AND metres <= 50
)
