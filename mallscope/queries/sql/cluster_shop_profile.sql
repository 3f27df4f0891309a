SELECT cid, avg(shop_score) AS shop_avg,
       if(stddev_pop(shop_score) < 1e-9, 0, stddev_pop(shop_score)) AS shop_std,
       count(*) FILTER (shop_score IS NULL OR shop_score = 0) / count(*) AS null_score, start_date, end_date
FROM vip_clusters
JOIN intention_portrait USING (userid, start_date, end_date)
WHERE part_type = 'vip'
GROUP BY cid, start_date, end_date
