-- The undirected ties of the monthly call graphs, each given once.
SELECT DISTINCT part_month, least(caller, callee) AS userid, greatest(caller, callee) AS opp_userid FROM call_edges
