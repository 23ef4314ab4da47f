WITH verdicts AS (
    SELECT ingest_date,
           unnest(['injury_sum', 'not_negative', 'notified_after', 'month', 'weekday', 'hour']) AS rule,
           unnest([
               i_injuries_total = i_injuries_fatal::BIGINT + i_injuries_incapacitating
                                  + i_injuries_non_incapacitating + i_injuries_reported_not_evident,
               (i_injuries_total >= 0)::INT + (i_injuries_fatal >= 0)::INT = 2,
               t_date_police_notified >= t_crash_date,
               crash_month = month(day),
               i_crash_day_of_week = dayofweek(day) + 1,
               i_crash_hour = hour(t_crash_date)]) AS holds
    FROM curated
)
SELECT ingest_date, rule, count(*) FILTER (holds) AS passed, count(*) FILTER (NOT holds) AS failed,
       count(*) - count(holds) AS unchecked, failed / nullif(passed + failed, 0) AS failure_rate
FROM verdicts
GROUP BY ingest_date, rule
