SELECT * FROM social_mutual_portrait WHERE round(score_dis, 9) >= 0.6 AND part_type = 'vip'
