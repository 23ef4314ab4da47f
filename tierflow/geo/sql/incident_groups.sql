WITH RECURSIVE links AS MATERIALIZED (
    SELECT DISTINCT unnest([id_a, id_b]) AS here, unnest([id_b, id_a]) AS there FROM near_rows
), reached AS (
    SELECT here AS report, here AS origin FROM links
    UNION
    SELECT there, origin FROM reached JOIN links ON here = report WHERE origin < there
)
SELECT report AS crash_record_id, min(origin) AS incident_id, count(*) OVER (PARTITION BY incident_id) AS reports
FROM reached
GROUP BY report
