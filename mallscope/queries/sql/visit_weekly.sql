WITH days AS (SELECT * FROM visit_daily JOIN period_calendar USING (part_date)),
per_mall AS (
    SELECT userid, start_date, mall, count(*) AS cnt
    FROM (SELECT userid, start_date, unnest(mall_list) AS mall FROM days)
    GROUP BY ALL
),
lists AS (
    SELECT userid, start_date, list({'mall': mall, 'cnt': cnt} ORDER BY mall) AS entries
    FROM per_mall
    GROUP BY ALL
)
SELECT userid, count(*) AS visit_cnt, min(start_time) AS start_min, max(end_time) AS end_max,
       trunc(avg(timespan_total))::BIGINT AS timespan_day_avg,
       trunc(avg(timespan_avg))::BIGINT AS timespan_mall_avg,
       trunc(avg(dura_sum_sum))::BIGINT AS dura_day_avg,
       (sum(dura_sum_sum) // sum(mall_cnt))::BIGINT AS dura_mall_avg,
       sum(mall_cnt)::BIGINT AS mall_cnt, any_value(entries) AS mall_list,
       sum(area_center_cnt)::BIGINT AS area_center_cnt, sum(area_songbei_cnt)::BIGINT AS area_songbei_cnt,
       sum(area_shida_cnt)::BIGINT AS area_shida_cnt, start_date, end_date
FROM days
JOIN lists USING (userid, start_date)
GROUP BY userid, start_date, end_date
