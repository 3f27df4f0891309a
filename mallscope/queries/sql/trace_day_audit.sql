WITH counted AS (
    SELECT part_date, count(*) AS row_cnt, count(DISTINCT userid) AS user_cnt,
           count(*) FILTER (userid IS NULL OR length(userid) <> 11) AS bad_user_cnt,
           count(*) FILTER (startt IS NULL OR endt IS NULL OR endt < startt) AS bad_time_cnt,
           count(*) FILTER (strftime(epoch_ms(startt + 28800000), '%Y%m%d') < part_date) AS late_cnt
    FROM signal_trace
    GROUP BY ALL
),
different AS (SELECT part_date, count(*) AS n FROM (SELECT DISTINCT * FROM signal_trace) GROUP BY ALL)
SELECT part_date, coalesce(row_cnt, 0) AS row_cnt, coalesce(user_cnt, 0) AS user_cnt,
       coalesce(row_cnt - n, 0) AS repeat_cnt, coalesce(bad_user_cnt, 0) AS bad_user_cnt,
       coalesce(bad_time_cnt, 0) AS bad_time_cnt, coalesce(late_cnt, 0) AS late_cnt
FROM period_calendar
LEFT JOIN counted USING (part_date)
LEFT JOIN different USING (part_date)
