-- Fills the histogram one age at a time.
WITH RECURSIVE
known AS (SELECT start_date, end_date, gender, age, count(*) AS n FROM vip_clusters GROUP BY ALL),
filled(start_date, end_date, gender, age, n) AS (
    SELECT DISTINCT start_date, end_date, gender, 17, 0::BIGINT FROM known
    UNION ALL
    SELECT f.start_date, f.end_date, f.gender, f.age + 1,
           if(min(k.age) = f.age + 1, arg_min(k.n, k.age), (f.n + arg_min(k.n, k.age)) // 2)
    FROM filled f
    JOIN known k ON k.start_date = f.start_date AND k.gender = f.gender AND k.age > f.age
    GROUP BY f.start_date, f.end_date, f.gender, f.age, f.n
),
banded AS (
    SELECT *, CASE WHEN age <= 25 THEN 0 WHEN age <= 35 THEN 2 WHEN age <= 45 THEN 4 WHEN age <= 60 THEN 6
                   ELSE 8 END + if(gender = 'm', 1, 2) AS cid
    FROM filled
    WHERE age >= 18
)
SELECT cid, age, gender,
       (n - min(n) OVER peers) / nullif(max(n) OVER peers - min(n) OVER peers, 0) AS age_sim,
       start_date, end_date
FROM banded
WINDOW peers AS (PARTITION BY start_date, cid)
