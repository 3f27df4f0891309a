WITH days AS (
    SELECT unnest(generate_series(strptime(min(part_date), '%Y%m%d'), strptime(max(part_date), '%Y%m%d'),
                                  INTERVAL 1 DAY))::DATE AS d
    FROM signal_trace
),
weeks AS (SELECT d, d - ((isodow(d) + 4) % 7)::INT AS wednesday FROM days)
SELECT strftime(d, '%Y%m%d') AS part_date,
       strftime(d - 1, '%Y%m%d') AS pre_date,
       strftime(wednesday, '%Y%m%d') AS start_date,
       strftime(wednesday + 6, '%Y%m%d') AS end_date,
       strftime(wednesday - 7, '%Y%m%d') AS pre_start,
       strftime(wednesday - 1, '%Y%m%d') AS pre_end,
       strftime(date_trunc('week', d), '%Y%m%d') AS monday,
       strftime(d, '%Y%m01') AS month_start,
       strftime(last_day(d), '%Y%m%d') AS month_end,
       strftime(wednesday, '%Y%m') AS week_month,
       CASE WHEN isodow(d) >= 6 THEN 'weekend' ELSE 'weekday' END AS part_dtype
FROM weeks
