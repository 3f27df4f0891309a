-- The edges of the monthly call graphs, each with its caller's out-degree.
SELECT part_month, userid AS caller, opp_userid AS callee,
       count(*) OVER (PARTITION BY part_month, userid) AS fan_out
FROM call_circle
WHERE calling_dur > 0 AND calling_cnt > 0
