SELECT userid, count(*) AS cnt, min(enter) AS enter_min, max(leave) AS leave_max,
       trunc(avg(dura))::BIGINT AS timespan_avg, trunc(avg(dura_sum))::BIGINT AS durasum_avg,
       sum(dura_sum)::BIGINT AS durasum_sum, trunc(avg(base_conn_cnt))::BIGINT AS base_conn_cnt_avg,
       trunc(avg(base_uniq_cnt))::BIGINT AS base_uniq_cnt_avg, min(level) AS level,
       month_start AS start_date, month_end AS end_date, part_mall
FROM shopping_days
GROUP BY userid, month_start, month_end, part_mall
HAVING count(*) <= (month_end::INT - month_start::INT) // 2 + 1
