-- Rows, users and a control total of the tables that lead to the shopping-intention portrait, per day or week.
SELECT table_name, period, count(*) AS row_cnt, count(DISTINCT userid) AS user_cnt,
       sum(coalesce(summed, 0))::DOUBLE AS check_sum
FROM (SELECT 'visit_blacklist' AS table_name, start_date AS period, userid, visit_cnt AS summed FROM visit_blacklist
      UNION ALL SELECT 'visit_daily', part_date, userid, dura_sum_sum FROM visit_daily
      UNION ALL SELECT 'target_activity', part_date, userid, act_m FROM target_activity
      UNION ALL SELECT 'target_portrait', start_date, userid, act_m FROM target_portrait
      UNION ALL SELECT 'app_preference_portrait', part_date, userid, shop_score FROM app_preference_portrait
      UNION ALL SELECT 'intention_portrait', start_date, userid, shop_score FROM intention_portrait)
GROUP BY ALL
