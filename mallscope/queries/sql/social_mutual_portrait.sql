SELECT userid, opp_userid, calling_avg_r AS rank_avg, calling_cnt_r AS rank_cnt, score_r AS rank_dis,
       call_score AS score_dis, part_type, part_month
FROM social_distance
JOIN monthly_cohorts USING (userid, part_month)
