-- The distinct named and placed entries filed under malls: the cleaned list where no two need merging.
SELECT DISTINCT trim(store) AS store, lng, lat
FROM poi
WHERE regexp_matches(labels, '^ *购物服务;商场($|[;|])') AND NOT contains(store, '商行')
  AND lng IS NOT NULL AND lat IS NOT NULL
