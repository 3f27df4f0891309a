SELECT cid, avg(d) AS act_weekday_avg, if(stddev_pop(d) < 1e-9, 0, stddev_pop(d)) AS act_weekday_std,
       avg(e) AS act_weekend_avg, if(stddev_pop(e) < 1e-9, 0, stddev_pop(e)) AS act_weekend_std,
       start_date, end_date
FROM (SELECT *, ln(coalesce(act_weekday, 0) + 1) AS d, ln(coalesce(act_weekend, 0) + 1) AS e
      FROM vip_clusters
      JOIN target_portrait USING (userid, start_date, end_date))
GROUP BY cid, start_date, end_date
