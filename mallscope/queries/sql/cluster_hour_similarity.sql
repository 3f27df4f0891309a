SELECT cid, act_hour,
       (n - min(n) OVER peers) / nullif(max(n) OVER peers - min(n) OVER peers, 0) AS act_sim,
       start_date, end_date
FROM (SELECT cid, act_hour, start_date, end_date, count(*) AS n
      FROM vip_clusters
      JOIN intention_portrait USING (userid, start_date, end_date)
      WHERE part_type = 'vip' AND act_hour > 0
      GROUP BY ALL)
WINDOW peers AS (PARTITION BY start_date, cid)
