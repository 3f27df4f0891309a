SELECT DISTINCT v.userid, opp_userid, cid, score_dis AS social_inti, start_date, end_date
FROM vip_clusters v
JOIN social_mutual_portrait m ON m.userid = v.userid AND m.part_month = v.start_date[1:6]
