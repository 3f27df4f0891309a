WITH offline AS (
    SELECT userid, 'vip' AS part_type, start_date, cnt_w, duration_avg_w, duration_w, loyalty_cur AS act
    FROM vip_portrait
    UNION ALL
    SELECT userid, 'target', start_date, cnt_w, duration_avg_w, duration_w, act_w FROM target_portrait
),
online AS (
    SELECT userid, part_type, strftime(d - ((isodow(d) + 4) % 7)::INT, '%Y%m%d') AS start_date,
           avg(shop_score) AS shop
    FROM (SELECT *, strptime(part_date, '%Y%m%d')::DATE AS d FROM app_preference_portrait)
    GROUP BY ALL
),
compared AS (
    SELECT o.*, w.end_date, n.shop, h.hour,
           o.duration_w / nullif(p.duration_w, 0) - 1 AS visit_change,
           o.act / nullif(p.act, 0) - 1 AS act_change, n.shop - nullif(m.shop, 0) AS shop_change
    FROM offline o
    JOIN trace_weeks w ON w.start_date = o.start_date
    LEFT JOIN offline p ON p.userid = o.userid AND p.part_type = o.part_type AND p.start_date = w.pre_start
    LEFT JOIN online n ON n.userid = o.userid AND n.part_type = o.part_type AND n.start_date = o.start_date
    LEFT JOIN online m ON m.userid = o.userid AND m.part_type = o.part_type AND m.start_date = w.pre_start
    LEFT JOIN app_active_hour h
           ON h.userid = o.userid AND h.part_type = o.part_type AND h.start_date = o.start_date
)
SELECT userid, cnt_w AS visit_cnt, duration_avg_w AS visit_avg,
       if(abs(visit_change) >= 1e-9, visit_change, 0) AS visit_incr,
       if(abs(act_change) >= 1e-9, act_change, 0) AS act_incr, shop AS shop_score,
       CASE WHEN shop IS NOT NULL THEN if(abs(shop_change) >= 1e-9, shop_change, 0) END AS shop_incr,
       CASE WHEN shop IS NOT NULL THEN coalesce(hour, -1) END AS act_hour, part_type, start_date, end_date
FROM compared
