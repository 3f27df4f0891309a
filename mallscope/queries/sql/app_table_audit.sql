SELECT table_name, part_type, part_date, count(*) AS row_cnt, count(DISTINCT userid) AS user_cnt,
       count(*) FILTER (positive) AS positive_cnt
FROM (SELECT 'app_usage_hourly' AS table_name, part_type, part_date, userid, flow > 0 AS positive
      FROM app_usage_hourly
      UNION ALL
      SELECT 'app_usage_daily', part_type, part_date, userid, flow > 0 FROM app_usage_daily
      UNION ALL
      SELECT 'app_preference_portrait', part_type, part_date, userid, shop_incr > 0
      FROM app_preference_portrait)
GROUP BY ALL
