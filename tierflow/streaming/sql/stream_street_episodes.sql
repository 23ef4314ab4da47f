WITH gaps AS (
    SELECT street, t_crash_date, i_injuries_total,
           t_crash_date - INTERVAL 60 MINUTE
               > lag(t_crash_date) OVER (PARTITION BY street ORDER BY t_crash_date) AS starts_episode
    FROM curated WHERE street IS NOT NULL AND t_crash_date IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (starts_episode) OVER (PARTITION BY street ORDER BY t_crash_date) AS episode
    FROM gaps
)
SELECT street, min(t_crash_date) AS first_time, max(t_crash_date) AS last_time, count(*) AS crash_records,
       coalesce(sum(i_injuries_total), 0)::BIGINT AS injuries
FROM numbered
GROUP BY street, episode
HAVING crash_records > 1
