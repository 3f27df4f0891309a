-- Measures every entry against all its namesakes, and follows the links until nothing new is reached.
WITH RECURSIVE
named AS (
    SELECT *, regexp_replace(
               translate(regexp_replace(store, '(?s)[(（].*|[ \t\x{3000}]', '', 'g'),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '([东南西北]门|[a-z]座|[0-9]+(号门|期))+$', '') AS name
    FROM (SELECT * FROM poi UNION SELECT * FROM mall_poi)
    WHERE regexp_matches(labels, '^购物服务;商场($|[;|])') AND addr IS DISTINCT FROM '[]'
      AND lng IS NOT NULL AND lat IS NOT NULL
),
entries AS (
    SELECT *, row_number() OVER (ORDER BY length(store), lnum DESC NULLS LAST, store, lng, lat,
                                          addr NULLS LAST, labels NULLS LAST) AS place
    FROM named WHERE name <> ''
),
near AS MATERIALIZED (
    SELECT a.place, b.place AS other
    FROM entries a JOIN entries b USING (name)
    WHERE sqrt(pow(77521 * (a.lng - b.lng), 2) + pow(111195 * (a.lat - b.lat), 2)) < 300
),
reach(origin, place) AS (
    SELECT place, place FROM near GROUP BY place HAVING place = min(other)
    UNION
    SELECT origin, other FROM reach JOIN near USING (place)
)
SELECT name, store, labels, addr, lng, lat, lnum, entry_cnt
FROM entries
JOIN (SELECT best AS place, count(*) AS entry_cnt
      FROM (SELECT min(origin) AS best FROM reach GROUP BY place) GROUP BY best) USING (place)
