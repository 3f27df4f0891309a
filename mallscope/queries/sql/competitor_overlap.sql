SELECT mall, start_date, count(*) AS visitor_cnt, count(cnt_w) AS core_cnt,
       coalesce(sum(cnt) FILTER (cnt_w IS NOT NULL), 0)::BIGINT AS core_visits,
       count(cnt_w) / count(*) AS core_share
FROM weekly_mall_visits
LEFT JOIN vip_portrait USING (userid, start_date)
WHERE NOT starts_with(mall, 'outlets')
GROUP BY mall, start_date
