SELECT *
FROM vip_portrait
WHERE cnt_w >= 1 AND round(loyalty, 9) > 4 AND start_date <= '20200116' AND end_date >= '20200120'
