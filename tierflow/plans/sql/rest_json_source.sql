WITH answers AS (
    SELECT *, row_number() OVER (PARTITION BY pulled_at, url ORDER BY attempt, response_id) AS turn,
           count(*) OVER (PARTITION BY pulled_at, url) AS recorded,
           coalesce(status IN (500, 502, 503, 504), true) AS wants_retry
    FROM feed_arrays
)
SELECT pulled_at, url, turn::INT AS tries, status,
       CASE WHEN wants_retry THEN 'exhausted' WHEN status <> 200 THEN 'refused'
            WHEN items IS NULL THEN 'malformed' ELSE 'ok' END AS outcome,
       coalesce(len([item FOR item IN items IF json_type(item) = 'OBJECT']), 0) AS records
FROM answers
WHERE NOT wants_retry OR turn = 6 OR turn = recorded
QUALIFY turn = min(turn) OVER (PARTITION BY pulled_at, url)
