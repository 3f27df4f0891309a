SELECT userid,
       (max(endt) - min(startt)) // 60000 AS dura,
       (sum(endt - startt) // 60000)::BIGINT AS dura_sum,
       (sum(endt - startt) // (60000 * count(*)))::BIGINT AS dura_avg,
       (sum(endt - startt) // (1000 * count(*)))::BIGINT AS dura_avg_s,
       strftime(epoch_ms(min(startt) + 28800000), '%H:%M:%S') AS enter,
       strftime(epoch_ms(max(endt) + 28800000), '%H:%M:%S') AS leave,
       count(*) AS base_conn_cnt, count(DISTINCT baseid) AS base_uniq_cnt,
       min(level) AS level, part_date, part_mall
FROM mall_traces
WHERE userid IS NOT NULL AND startt IS NOT NULL AND endt IS NOT NULL
GROUP BY userid, part_date, part_mall
