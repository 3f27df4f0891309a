SELECT table_name, part_month, count(*) AS row_cnt, count(DISTINCT userid) AS user_cnt,
       sum(checked)::BIGINT AS check_sum
FROM (SELECT 'voice_stats' AS table_name, part_month, userid, calling_cnt AS checked FROM voice_stats
      UNION ALL SELECT 'call_circle', part_month, userid, call_days FROM call_circle
      UNION ALL SELECT 'social_pagerank', part_month, userid, in_d FROM social_pagerank
      UNION ALL SELECT 'social_distance', part_month, userid, called_avg_r FROM social_distance
      UNION ALL SELECT 'social_user_portrait', part_month, userid, rank_g FROM social_user_portrait
      UNION ALL SELECT 'social_mutual_portrait', part_month, userid, rank_cnt FROM social_mutual_portrait)
GROUP BY ALL
