SELECT *
FROM shopping_places
WHERE (store IS NULL OR NOT ends_with(store, '商行'))
  AND (label2 IN ('商场', '个人用品/化妆品店', '服装鞋帽皮具店', '体育用品店')
       OR label2 = '特色商业街' AND label3 IN ('步行街', '特色商业街')
       OR label2 = '专卖店' AND label3 IN ('儿童用品店', '礼品饰品店', '珠宝首饰工艺品'))
