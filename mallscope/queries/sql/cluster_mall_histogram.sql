SELECT cid, mall, sum(cnt)::BIGINT AS mcnt, start_date, end_date
FROM vip_clusters
JOIN weekly_mall_visits USING (userid, start_date)
WHERE NOT starts_with(mall, 'outlets')
GROUP BY ALL
