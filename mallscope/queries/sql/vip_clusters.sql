SELECT v.userid, cid, gender, age, loyalty, start_date, end_date
FROM vip_portrait v
JOIN classifiable_users u ON u.userid = v.userid AND u.part_month = v.start_date[1:6]
WHERE round(loyalty, 9) > 2
  AND EXISTS (SELECT 1 FROM monthly_cohorts c
              WHERE c.userid = u.userid AND c.part_month = u.part_month AND in_both)
  AND EXISTS (SELECT 1 FROM social_user_portrait s WHERE s.userid = u.userid AND s.part_month = u.part_month)
QUALIFY row_number() OVER (PARTITION BY start_date, cid ORDER BY round(loyalty, 9) DESC, v.userid)
        < 3 * count(*) OVER (PARTITION BY start_date, cid) // 5
