SELECT date_trunc('month', crash_date)::DATE AS month_start, crash_type, count(*) AS gold_rows,
       sum(crash_records)::BIGINT AS crash_records, coalesce(sum(fatalities), 0)::BIGINT AS fatalities,
       coalesce(sum(injuries), 0)::BIGINT AS injuries, count(*) - count(injuries) AS unknown_injury_rows
FROM gold_states
WHERE is_final
GROUP BY 1, 2
