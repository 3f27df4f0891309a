SELECT s.part_mall, s.part_date, count(*) AS seen_cnt, count(d.userid) AS valid_cnt,
       count(w.userid) AS visitor_cnt, count(d.userid) - count(w.userid) AS staff_cnt
FROM mall_day_stats s
LEFT JOIN shopping_days d ON d.userid = s.userid AND d.part_mall = s.part_mall AND d.part_date = s.part_date
LEFT JOIN vip_weekly w ON w.userid = d.userid AND w.part_mall = d.part_mall AND w.start_date = d.start_date
GROUP BY s.part_mall, s.part_date
