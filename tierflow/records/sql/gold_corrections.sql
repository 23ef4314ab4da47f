WITH signed AS (
    SELECT report_type, crash_type, day, -1::BIGINT AS sign, i_injuries_fatal, i_injuries_total
    FROM curated SEMI JOIN latest_deliveries USING (crash_record_id)
    UNION ALL
    SELECT report_type, crash_type, t_crash_date::DATE, 1, i_injuries_fatal, i_injuries_total
    FROM latest_deliveries SEMI JOIN crash_bronze USING (crash_record_id)
)
SELECT report_type, crash_type, day AS crash_date, sum(sign)::BIGINT AS records_delta,
       coalesce(sum(sign * i_injuries_fatal), 0)::BIGINT AS fatalities_delta,
       coalesce(sum(sign * i_injuries_total), 0)::BIGINT AS injuries_delta
FROM signed
GROUP BY ALL
HAVING records_delta <> 0 OR fatalities_delta <> 0 OR injuries_delta <> 0
