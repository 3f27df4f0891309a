SELECT table_name, start_date, count(*) AS row_cnt, count(DISTINCT userid) AS user_cnt,
       sum(visits)::BIGINT AS visit_sum
FROM (SELECT 'vip_weekly' AS table_name, start_date, userid, cnt AS visits FROM vip_weekly
      UNION ALL SELECT 'vip_portrait', start_date, userid, cnt_m FROM vip_portrait
      UNION ALL SELECT 'visit_blacklist', start_date, userid, visit_cnt FROM visit_blacklist
      UNION ALL SELECT 'visit_weekly', start_date, userid, mall_cnt FROM visit_weekly
      UNION ALL SELECT 'target_portrait', start_date, userid, cnt_m FROM target_portrait)
GROUP BY ALL
