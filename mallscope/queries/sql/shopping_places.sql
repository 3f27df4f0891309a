-- The distinct points of interest filed under shopping.
SELECT * EXCLUDE (path), path[2] AS label2, path[3] AS label3
FROM (SELECT DISTINCT *, string_split(string_split(labels, '|')[1], ';') AS path FROM poi)
WHERE path[1] = '购物服务' AND addr IS DISTINCT FROM '[]'
