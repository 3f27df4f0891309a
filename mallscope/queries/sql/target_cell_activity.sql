WITH days AS (
    SELECT userid, part_date, count(DISTINCT baseid) AS n
    FROM signal_trace
    WHERE baseid IS NOT NULL
    GROUP BY ALL
)
SELECT d.userid, d.n AS act_d, avg(e.n) FILTER (d.part_date::INT - e.part_date::INT <= 6) AS act_w,
       avg(e.n) AS act_m, d.part_date
FROM days d
JOIN prospect_days p ON p.userid = d.userid AND p.part_date = d.part_date
JOIN days e ON e.userid = d.userid AND e.part_date[1:6] = d.part_date[1:6] AND e.part_date <= d.part_date
GROUP BY d.userid, d.n, d.part_date
