-- The users whose age and gender place them in a cluster.
SELECT userid, part_month, age, if(b.gender = '1', 'm', 'w') AS gender,
       CASE WHEN age <= 25 THEN 0 WHEN age <= 35 THEN 2 WHEN age <= 45 THEN 4 WHEN age <= 60 THEN 6 ELSE 8 END
           + if(b.gender = '1', 1, 2) AS cid
FROM basic_info b
WHERE age BETWEEN 18 AND 75 AND b.gender <> '3'
