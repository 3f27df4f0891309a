-- The training examples without their random split.
WITH wanted AS (
    SELECT start_date, 2 * count(*) FILTER (social_sim > 0) AS n FROM features_target GROUP BY ALL
),
examples AS (
    SELECT f.*, 1 AS label, greatest(1, coalesce(n, 0) // count(*) OVER (PARTITION BY start_date)) AS copies
    FROM features_vip f
    LEFT JOIN wanted USING (start_date)
    UNION ALL
    SELECT f.*, 0, 1
    FROM features_target f
    JOIN wanted USING (start_date)
    QUALIFY row_number() OVER (PARTITION BY start_date ORDER BY round(social_sim, 9) DESC, userid) <= n
)
SELECT userid, start_date, label, copies, cid, gender, coalesce(age_sim, 0) AS age_sim, act_online_sim,
       coalesce(shop_dis, 0) AS shop_dis, coalesce(act_weekday_dis, 0) AS act_weekday_dis,
       coalesce(act_weekend_dis, 0) AS act_weekend_dis, mall_sim, social_sim
FROM examples
