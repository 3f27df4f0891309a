SELECT *
FROM app_preference_portrait
WHERE round(shop_score, 9) > 3 AND round(pay_score, 9) > 0 AND act_hour >= 18 AND part_type = 'target'
