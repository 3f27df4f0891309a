SELECT *
FROM social_user_portrait
WHERE round(score_cnt, 9) > 0 AND round(score_dur, 9) > 0 AND round(score_pr, 9) > 0.5
ORDER BY rank_l, part_month, part_type
LIMIT 100
