WITH this_week AS (SELECT userid, start_date, cnt_w FROM vip_portrait WHERE loyalty IS NOT NULL),
week_before AS (
    SELECT userid, w.start_date, true AS was_loyal
    FROM this_week t
    JOIN trace_weeks w ON w.pre_start = t.start_date
)
SELECT start_date, count(*) FILTER (was_loyal IS NULL) AS new_cnt,
       count(*) FILTER (was_loyal AND cnt_w > 0) AS returning_cnt,
       count(*) FILTER (was_loyal AND cnt_w = 0) AS absent_cnt, count(*) FILTER (cnt_w IS NULL) AS lost_cnt,
       count(*) FILTER (was_loyal AND cnt_w > 0) / nullif(count(was_loyal), 0) AS return_rate
FROM this_week
FULL JOIN week_before USING (userid, start_date)
GROUP BY start_date
