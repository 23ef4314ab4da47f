WITH RECURSIVE answers AS (
    SELECT *, row_number() OVER (page ORDER BY attempt, answer_id) AS turn, count(*) OVER page AS recorded,
           CASE WHEN status = 200 AND json_valid(body)
                THEN CASE WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]') END END AS items
    FROM feed_pages
    WINDOW page AS (PARTITION BY url, pulled_at, page_offset)
),
last_answers AS (
    FROM answers
    WHERE status NOT IN (500, 502, 503, 504) OR turn = 6 OR turn = recorded
    QUALIFY turn = min(turn) OVER (PARTITION BY url, pulled_at, page_offset)
),
offsets AS (
    SELECT DISTINCT url, pulled_at, 0::BIGINT AS page_offset FROM feed_pages
    UNION ALL
    SELECT url, pulled_at, page_offset + len(items)
    FROM offsets JOIN last_answers USING (url, pulled_at, page_offset) WHERE len(items) > 0
),
visits AS (
    SELECT *, [item FOR item IN items IF json_type(item) = 'OBJECT'] AS objects,
           bool_and(items IS NOT NULL) OVER (PARTITION BY url, pulled_at) AS is_complete
    FROM offsets LEFT JOIN last_answers USING (url, pulled_at, page_offset)
),
landed AS (
    SELECT url, pulled_at, record ->> 'crash_record_id' AS record_id
    FROM (SELECT url, pulled_at, unnest(objects) AS record FROM visits WHERE is_complete)
    QUALIFY record_id IS NULL OR pulled_at = min(pulled_at) OVER (PARTITION BY record_id)
)
SELECT url, pulled_at, if(is_complete, 'complete', 'failed') AS outcome, max(page_offset) AS stop_offset,
       count(*) FILTER (len(items) > 0) AS pages, coalesce(sum(len(objects)), 0)::BIGINT AS records,
       coalesce(sum(turn), 0)::BIGINT AS tries,
       (SELECT count(*) FROM landed l WHERE l.url = v.url AND l.pulled_at = v.pulled_at) AS landed_rows
FROM visits v
GROUP BY url, pulled_at, is_complete
