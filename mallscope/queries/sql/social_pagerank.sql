WITH RECURSIVE scores(iteration, part_month, userid, score) AS (
    SELECT DISTINCT 0, part_month, caller, 1::DOUBLE FROM call_links
    UNION ALL
    SELECT s.iteration + 1, l.part_month, l.callee, 0.15 + 0.85 * sum(s.score * l.weight)
    FROM scores s
    JOIN call_links l ON l.part_month = s.part_month AND l.caller = s.userid
    WHERE s.iteration < 10
    GROUP BY s.iteration, l.part_month, l.callee
)
SELECT userid, score,
       row_number() OVER (PARTITION BY part_month ORDER BY round(score, 9) DESC, userid) AS rank,
       (SELECT count(*) FROM call_edges e WHERE e.part_month = s.part_month AND e.callee = s.userid) AS in_d,
       (SELECT count(*) FROM call_edges e WHERE e.part_month = s.part_month AND e.caller = s.userid) AS out_d,
       part_month
FROM scores s
WHERE iteration = 10
