SELECT userid, min(enter) AS start_time, max(leave) AS end_time,
       date_diff('second', min(enter)::TIME, max(leave)::TIME) // 60 AS timespan_total,
       trunc(avg(timespan))::BIGINT AS timespan_avg, sum(dura_sum_min)::BIGINT AS dura_sum_sum,
       trunc(avg(dura_sum_min))::BIGINT AS dura_sum_avg, count(*) AS mall_cnt,
       list(mall ORDER BY mall) AS mall_list,
       count(*) FILTER (area = 'center') AS area_center_cnt,
       count(*) FILTER (area = 'songbei') AS area_songbei_cnt,
       count(*) FILTER (area = 'shida') AS area_shida_cnt,
       min(level) AS level, part_date
FROM target_visits v
JOIN period_calendar c USING (part_date)
WHERE NOT EXISTS (SELECT 1 FROM visit_blacklist b
                  WHERE b.userid = v.userid AND b.mall = v.mall AND b.start_date <= c.start_date)
GROUP BY userid, part_date
