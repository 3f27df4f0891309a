WITH users AS (
    SELECT userid, start_date, start_date[1:6] AS part_month, max(part_type) AS part_type,
           if(count(*) = 2, 'both', max(part_type)) AS segment
    FROM weekly_cohorts
    GROUP BY userid, start_date
)
SELECT userid, start_date, segment, v.loyalty, v.cnt_w AS own_visits, t.cnt_w AS mall_visits,
       i.shop_score, i.act_hour, p.score AS score_pr, b.gender, b.age
FROM users
LEFT JOIN vip_portrait v USING (userid, start_date)
LEFT JOIN target_portrait t USING (userid, start_date)
LEFT JOIN intention_portrait i USING (userid, start_date, part_type)
LEFT JOIN social_pagerank p USING (userid, part_month)
LEFT JOIN basic_info b USING (userid, part_month)
