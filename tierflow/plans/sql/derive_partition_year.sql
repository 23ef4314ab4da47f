SELECT delivery_id, crash_date, year(t_crash_date)::INT AS crash_year, i_crash_month AS crash_month
FROM deliveries
