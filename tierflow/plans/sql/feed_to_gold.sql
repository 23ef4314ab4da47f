WITH landed AS (
    SELECT pulled_at, record ->> 'report_type' AS report_type, record ->> 'crash_type' AS crash_type,
           t_crash_date::DATE AS crash_date,
           try_cast(regexp_extract(record ->> 'injuries_fatal', '^\s*([+-]?\d+)\s*$', 1) AS INT) AS killed,
           try_cast(regexp_extract(record ->> 'injuries_total', '^\s*([+-]?\d+)\s*$', 1) AS INT) AS hurt
    FROM feed_records
    QUALIFY crash_record_id IS NULL OR pulled_at = min(pulled_at) OVER (PARTITION BY crash_record_id)
), pulls AS (
    SELECT pulled_at, 'r' || row_number() OVER (ORDER BY pulled_at) AS run_id
    FROM (SELECT DISTINCT pulled_at FROM feed_responses)
), sums AS (
    SELECT report_type, crash_type, crash_date, pulled_at, run_id,
           count(*) AS records, sum(killed) AS killed, sum(hurt) AS hurt
    FROM landed JOIN pulls USING (pulled_at) GROUP BY ALL
)
SELECT sha1(json_merge_patch('{}', json_object(
           'report_type', report_type, 'crash_type', crash_type, 'crash_date', crash_date))::VARCHAR) AS id,
       report_type, crash_type, crash_date, sum(records)::BIGINT AS crash_records,
       CASE WHEN count(killed) = count(*) THEN sum(killed) END::BIGINT AS fatalities,
       CASE WHEN count(hurt) = count(*) THEN sum(hurt) END::BIGINT AS injuries,
       max(pulled_at) AS ingest_date, arg_max(run_id, pulled_at) AS run_id
FROM sums
GROUP BY report_type, crash_type, crash_date
