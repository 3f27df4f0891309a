WITH days AS (SELECT userid, part_date, count(*) AS n FROM target_traces GROUP BY ALL)
SELECT d.userid, d.n AS act_d, avg(e.n) FILTER (d.part_date::INT - e.part_date::INT <= 6) AS act_w,
       avg(e.n) AS act_m, d.part_date, c.part_dtype
FROM days d
JOIN prospect_days p ON p.userid = d.userid AND p.part_date = d.part_date
JOIN period_calendar c ON c.part_date = d.part_date
JOIN days e ON e.userid = d.userid AND e.part_date BETWEEN c.month_start AND d.part_date
GROUP BY d.userid, d.n, d.part_date, c.part_dtype
