WITH classed AS (
    SELECT *, ln(flow) AS x,
           CASE WHEN appid IN ('C874', 'C1655', 'C65307', 'C1006', 'C632', 'C923', 'W142', 'C66988')
                THEN 'shop'
                WHEN appid IN ('C1167', 'C65816', 'C4518') THEN 'pay'
                WHEN appid IN ('C66739', 'C222343', 'C968') THEN 'fin' END AS app_class
    FROM app_usage_daily
    WHERE appname IS NOT NULL AND flow > 0
)
SELECT userid, appid, appname, app_class,
       CASE WHEN min(flow) OVER peers < max(flow) OVER peers
            THEN greatest(1, least(5, (x - avg(x) OVER peers) / stddev_pop(x) OVER peers + 3)) END AS score,
       part_type, part_date
FROM classed
WHERE app_class IS NOT NULL
WINDOW peers AS (PARTITION BY part_date, appid, appname)
