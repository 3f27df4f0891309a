SELECT f.userid, appid, appname, sum(flow)::BIGINT AS flow, part_type, part_date
FROM app_flow f
JOIN weekly_cohorts c ON c.userid = f.userid AND part_date BETWEEN start_date AND end_date
GROUP BY ALL
