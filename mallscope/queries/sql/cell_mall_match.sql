-- Measures every site against every mall, and walks each mall's sites one by one.
WITH RECURSIVE
pairs AS (
    SELECT s.lng, s.lat, m.store, m.area,
           sqrt(pow(77521 * (s.lng - m.lng), 2) + pow(111195 * (s.lat - m.lat), 2)) AS metres
    FROM (SELECT DISTINCT lng, lat FROM cell_info WHERE city = '2301') s
    JOIN mall_areas m ON m.area <> 'other'
),
picks AS (
    SELECT * FROM pairs WHERE metres < 300
    QUALIFY row_number() OVER (PARTITION BY lng, lat ORDER BY metres, store, area) = 1
),
queue AS (
    SELECT *, round(metres, 2) AS dis,
           row_number() OVER (PARTITION BY store, area ORDER BY metres, lng, lat) AS step
    FROM picks
),
walk(store, area, step, kept, radius, close_sites) AS (
    SELECT DISTINCT store, area, 0::BIGINT, false, 300, 0 FROM queue
    UNION ALL
    SELECT q.store, q.area, q.step, q.dis < w.radius,
           CASE WHEN q.dis >= w.radius THEN w.radius
                WHEN q.dis <= 100 AND w.close_sites >= 1 THEN 100
                WHEN q.dis > 100 AND q.dis <= 180 THEN 180
                ELSE w.radius END,
           w.close_sites + (q.dis < w.radius AND q.dis <= 100)::INT
    FROM walk w
    JOIN queue q ON q.store = w.store AND q.area = w.area AND q.step = w.step + 1 AND q.step <= 5
)
SELECT c.baseid, c.lng, c.lat, q.store, (dense_rank() OVER (ORDER BY q.store))::INT AS store_id, q.area, q.dis
FROM walk w
JOIN queue q USING (store, area, step)
JOIN cell_info c ON c.lng = q.lng AND c.lat = q.lat AND c.city = '2301'
WHERE w.kept AND q.store <> 'outlets'
UNION
SELECT baseid, lng, lat, mall, 0, 'songbei', 0 FROM mall_cell_info WHERE mall = 'outlets'
