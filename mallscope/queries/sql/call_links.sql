-- The edges with the share of the caller's score they carry, and a weightless loop that keeps every number.
SELECT part_month, caller, callee, 1 / fan_out AS weight FROM call_edges
UNION ALL
SELECT DISTINCT part_month, number, number, 0
FROM (SELECT part_month, unnest([caller, callee]) AS number FROM call_edges)
