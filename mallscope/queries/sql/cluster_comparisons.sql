-- Members and classifiable prospects compared with their clusters; described says whether all lookups hit.
WITH subjects AS (
    SELECT userid, 'vip' AS part_type, cid, age, start_date, end_date FROM vip_clusters
    UNION ALL
    SELECT t.userid, 'target', cid, age, start_date, end_date
    FROM target_portrait t
    JOIN classifiable_users u ON u.userid = t.userid AND u.part_month = t.start_date[1:6]
),
by_malls AS (
    SELECT userid, part_type, start_date,
           ln(1 + sum(cnt * coalesce(mcnt, 0)) / sqrt(sum(cnt * cnt))) AS mall_sim
    FROM subjects
    JOIN weekly_mall_visits USING (userid, start_date)
    LEFT JOIN cluster_mall_histogram USING (cid, start_date, mall)
    WHERE NOT starts_with(mall, 'outlets')
    GROUP BY ALL
),
by_contacts AS (
    SELECT opp_userid AS userid, start_date, max(social_inti) AS social_sim
    FROM cluster_social_intimacy
    GROUP BY opp_userid, start_date
),
compared AS (
    SELECT userid, part_type, cid, start_date, s.end_date, age_sim, act_sim, mall_sim, social_sim,
           if(coalesce(shop_score, 0) = 0, 1 - null_score, (shop_score - shop_avg) / nullif(3 * shop_std, 0))
               AS shop,
           (ln(coalesce(act_weekday, 0) + 1) - act_weekday_avg) / nullif(3 * act_weekday_std, 0) AS weekdays,
           (ln(coalesce(act_weekend, 0) + 1) - act_weekend_avg) / nullif(3 * act_weekend_std, 0) AS weekends,
           a.end_date || h.end_date || p.end_date || q.end_date IS NOT NULL AS described
    FROM subjects s
    LEFT JOIN intention_portrait USING (userid, part_type, start_date)
    LEFT JOIN target_portrait USING (userid, start_date)
    LEFT JOIN cluster_age_similarity a USING (cid, age, start_date)
    LEFT JOIN cluster_hour_similarity h USING (cid, act_hour, start_date)
    LEFT JOIN cluster_shop_profile p USING (cid, start_date)
    LEFT JOIN cluster_activity_profile q USING (cid, start_date)
    LEFT JOIN by_malls USING (userid, part_type, start_date)
    LEFT JOIN by_contacts USING (userid, start_date)
)
SELECT userid, cid, if(cid % 2 = 1, 1, 2) AS gender, age_sim, coalesce(act_sim, 0) AS act_online_sim,
       if(abs(shop) < 1e-9, 0, shop) AS shop_dis, if(abs(weekdays) < 1e-9, 0, weekdays) AS act_weekday_dis,
       if(abs(weekends) < 1e-9, 0, weekends) AS act_weekend_dis, coalesce(mall_sim, 0) AS mall_sim,
       coalesce(social_sim, 0) AS social_sim, start_date, end_date, part_type, described
FROM compared
