SELECT label2, label3, count(store) AS shop_cnt
FROM shopping_places
GROUP BY ALL
