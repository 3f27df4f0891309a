WITH candidates AS (
    SELECT userid, mall, area, part_date, min(startt) AS startt, max(endt) AS endt,
           sum(dura_sec)::BIGINT AS seconds, count(*) AS n, min(level) AS level
    FROM (SELECT DISTINCT * FROM target_traces)
    GROUP BY userid, mall, area, part_date
)
SELECT userid, mall, (endt - startt) // 60000 AS timespan, seconds // 60 AS dura_sum_min,
       seconds // (60 * n) AS dura_avg_min, seconds // n AS dura_avg_sec,
       strftime(epoch_ms(startt + 28800000), '%H:%M:%S') AS enter,
       strftime(epoch_ms(endt + 28800000), '%H:%M:%S') AS leave, area, level, part_date
FROM candidates
WHERE endt - startt BETWEEN 20 * 60000 AND 360 * 60000 AND seconds > 600
WINDOW in_order AS (PARTITION BY userid, part_date ORDER BY startt, endt, mall, area)
QUALIFY lead(startt) OVER in_order IS NULL
     OR lead(startt) OVER in_order - startt >= 1200000 AND lead(endt) OVER in_order >= endt
