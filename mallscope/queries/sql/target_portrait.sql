WITH in_week AS (
    SELECT userid, start_date, avg(act_d) FILTER (a.part_dtype = 'weekday') AS act_weekday,
           avg(act_d) FILTER (a.part_dtype = 'weekend') AS act_weekend
    FROM target_activity a
    JOIN period_calendar USING (part_date)
    GROUP BY ALL
),
in_month AS (
    SELECT userid, start_date, coalesce(sum(act_d) FILTER (part_date >= start_date), 0)::DOUBLE AS act_w,
           sum(act_d)::DOUBLE AS act_m
    FROM target_activity
    JOIN trace_weeks ON part_date[1:6] = week_month AND part_date <= end_date
    GROUP BY userid, start_date
),
activity AS (SELECT * FROM in_week JOIN in_month USING (userid, start_date))
SELECT userid, coalesce(mall_cnt, 0) AS cnt_w, cnt_m, coalesce(mall_cnt * timespan_mall_avg, 0) AS duration_w,
       duration_m, coalesce(timespan_mall_avg, 0) AS duration_avg_w, duration_m // cnt_m AS duration_avg_m,
       act_weekday, act_weekend, act_w, act_m, start_date, p.end_date
FROM weekly_prospects p
LEFT JOIN visit_weekly USING (userid, start_date)
LEFT JOIN activity USING (userid, start_date)
