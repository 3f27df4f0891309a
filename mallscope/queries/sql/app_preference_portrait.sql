WITH hours AS (
    SELECT userid, part_type, part_date, first(hour ORDER BY flow DESC, hour) AS act_hour
    FROM (SELECT userid, part_type, part_date, hour, sum(flow) AS flow
          FROM app_usage_hourly
          WHERE starts_with(appid, 'C') AND hour IS NOT NULL AND flow IS NOT NULL
          GROUP BY ALL)
    GROUP BY ALL
),
best AS (
    SELECT userid, part_type, part_date, max(score) FILTER (app_class = 'shop') AS shop,
           max(score) FILTER (app_class = 'pay') AS pay, max(score) FILTER (app_class = 'fin') AS fin
    FROM app_scores
    GROUP BY ALL
),
entered AS (
    SELECT userid, part_type, strptime(min(part_date), '%Y%m%d') AS first_day,
           (SELECT strptime(max(part_date), '%Y%m%d') FROM app_flow) AS final_day
    FROM (SELECT userid, part_type, part_date FROM hours UNION SELECT userid, part_type, part_date FROM best)
    GROUP BY userid, part_type
),
days AS (
    SELECT userid, part_type,
           strftime(unnest(generate_series(first_day, final_day, INTERVAL 1 DAY)), '%Y%m%d') AS part_date
    FROM entered
),
changes AS (
    SELECT *, shop - lag(shop) OVER by_day AS shop_change, pay - lag(pay) OVER by_day AS pay_change,
           fin - lag(fin) OVER by_day AS fin_change
    FROM days
    LEFT JOIN best USING (userid, part_type, part_date)
    LEFT JOIN hours USING (userid, part_type, part_date)
    WINDOW by_day AS (PARTITION BY userid, part_type ORDER BY part_date)
)
SELECT userid, coalesce(shop, 0) AS shop_score, coalesce(pay, 0) AS pay_score, coalesce(fin, 0) AS fin_score,
       if(abs(shop_change) >= 1e-9, shop_change, 0) AS shop_incr,
       if(abs(pay_change) >= 1e-9, pay_change, 0) AS pay_incr,
       if(abs(fin_change) >= 1e-9, fin_change, 0) AS fin_incr,
       coalesce(act_hour, -1) AS act_hour, part_type, part_date
FROM changes
