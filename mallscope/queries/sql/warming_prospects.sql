SELECT *
FROM intention_portrait
WHERE visit_cnt >= 2 AND round(visit_incr, 9) > 0 AND round(shop_score, 9) > 0.5 AND part_type = 'target'
