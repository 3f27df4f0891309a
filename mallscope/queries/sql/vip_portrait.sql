-- Gives every customer a row in every week, and carries loyalty through them recursively.
WITH RECURSIVE
scored AS (
    SELECT userid, start_date, cnt, timespan_avg,
           CASE WHEN min(timespan_avg) OVER peers = max(timespan_avg) OVER peers THEN 0
                ELSE greatest(-2, least(2, (x - avg(x) OVER peers) / stddev_pop(x) OVER peers)) + 2
                     + CASE cnt WHEN 1 THEN 2 WHEN 2 THEN 3 ELSE 3.5 END END AS points
    FROM (SELECT *, ln(timespan_avg + 1) AS x FROM vip_weekly WHERE part_mall = 'outlets')
    WINDOW peers AS (PARTITION BY start_date)
),
grid AS (
    SELECT u.userid, w.*, coalesce(cnt, 0) AS cnt_w, coalesce(timespan_avg, 0) AS duration_avg_w,
           coalesce(points, 0) AS points
    FROM (SELECT DISTINCT userid FROM scored) u
    JOIN trace_weeks w ON true
    LEFT JOIN scored s ON s.userid = u.userid AND s.start_date = w.start_date
),
carried(userid, week_no, loyalty) AS (
    SELECT DISTINCT userid, 0::BIGINT, NULL::DOUBLE FROM scored
    UNION ALL
    SELECT g.userid, g.week_no,
           CASE WHEN g.points + coalesce(c.loyalty, 0) / 2 > 0.3
                THEN g.points + coalesce(c.loyalty, 0) / 2 END
    FROM carried c
    JOIN grid g ON g.userid = c.userid AND g.week_no = c.week_no + 1
),
totals AS (
    SELECT *, (sum(cnt_w) OVER so_far)::BIGINT AS cnt_m,
           (sum(cnt_w * duration_avg_w) OVER so_far)::BIGINT AS duration_m
    FROM grid
    JOIN carried USING (userid, week_no)
    WINDOW so_far AS (PARTITION BY userid, week_month ORDER BY week_no)
)
SELECT userid, cnt_w, cnt_m, cnt_w * duration_avg_w AS duration_w, duration_m, duration_avg_w,
       coalesce(duration_m // nullif(cnt_m, 0), 0) AS duration_avg_m,
       CASE WHEN loyalty IS NOT NULL THEN points END AS loyalty_cur, loyalty, start_date, end_date
FROM totals
WHERE loyalty IS NOT NULL OR cnt_m > 0
