SELECT * FROM target_portrait WHERE cnt_w >= 2 AND duration_avg_w >= 60 AND duration_avg_w < 180 AND act_w >= 5
