WITH sites AS (SELECT DISTINCT lng, lat FROM mall_cell_info WHERE mall = 'outlets'),
main_homes AS (
    SELECT part_month, part_type,
           sqrt(pow(77521 * (lng - (SELECT avg(lng) FROM sites)), 2)
                + pow(111195 * (lat - (SELECT avg(lat) FROM sites)), 2)) AS metres
    FROM residence_cohort
    WHERE abs(lng) <= 180 AND abs(lat) <= 90 AND (lng <> 0 OR lat <> 0)
    QUALIFY row_number() OVER (PARTITION BY userid, part_type, part_month
                               ORDER BY days DESC, lng DESC, lat DESC) = 1
)
SELECT part_month, part_type, 2 * floor(metres / 2000)::BIGINT AS from_km, count(*) AS user_cnt
FROM main_homes
GROUP BY ALL
