-- Each week's prospects, with their visits in the month so far.
SELECT v.userid, w.start_date, w.end_date, w.week_month, sum(mall_cnt)::BIGINT AS cnt_m,
       sum(mall_cnt * timespan_mall_avg)::BIGINT AS duration_m
FROM visit_weekly v
JOIN trace_weeks w ON w.week_month = v.start_date[1:6] AND w.start_date >= v.start_date
GROUP BY ALL
