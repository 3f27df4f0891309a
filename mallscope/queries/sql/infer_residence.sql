-- Each mobile number's site with the most nights.
WITH sites AS (
    SELECT baseid, lng, lat FROM cell_info WHERE lng <> 0 OR lat <> 0
    QUALIFY row_number() OVER (PARTITION BY baseid ORDER BY lng, lat) = 1
), seen AS (
    SELECT userid, lng, lat, startt, (epoch_ms(startt) + INTERVAL 10 HOUR)::DATE AS night
    FROM signal_trace JOIN sites USING (baseid)
    WHERE length(userid) = 11 AND userid LIKE '1%' AND hour(epoch_ms(startt) + INTERVAL 8 HOUR) NOT BETWEEN 6 AND 21
), per_site AS (
    SELECT userid, lng, lat, count(DISTINCT night) AS nights, max(startt) AS last_seen FROM seen GROUP BY ALL
)
SELECT userid, lng, lat, nights::INT AS days, night_cnt
FROM per_site JOIN (SELECT userid, count(DISTINCT night)::INT AS night_cnt FROM seen GROUP BY ALL) USING (userid)
QUALIFY row_number() OVER (PARTITION BY userid ORDER BY nights DESC, last_seen DESC, lng, lat) = 1
