-- Rows, users and a control total of the four core-customer tables, per period and mall.
SELECT table_name, period, part_mall, count(*) AS row_cnt, count(DISTINCT userid) AS user_cnt,
       sum(coalesce(summed, 0))::BIGINT AS check_sum
FROM (SELECT 'mall_traces' AS table_name, part_date AS period, part_mall, userid, level AS summed FROM mall_traces
      UNION ALL SELECT 'mall_day_stats', part_date, part_mall, userid, dura FROM mall_day_stats
      UNION ALL SELECT 'vip_weekly', start_date, part_mall, userid, cnt FROM vip_weekly
      UNION ALL SELECT 'vip_portrait', start_date, 'outlets', userid, duration_m FROM vip_portrait)
GROUP BY ALL
