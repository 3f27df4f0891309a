-- 160 plain iterations leave less than 1e-11 of the starting error.
WITH RECURSIVE scores(iteration, part_month, userid, score) AS (
    SELECT DISTINCT 0, part_month, caller, 1::DOUBLE FROM call_links
    UNION ALL
    SELECT s.iteration + 1, l.part_month, l.callee, 0.15 + 0.85 * sum(s.score * l.weight)
    FROM scores s
    JOIN call_links l ON l.part_month = s.part_month AND l.caller = s.userid
    WHERE s.iteration < 160
    GROUP BY s.iteration, l.part_month, l.callee
)
SELECT userid, score, part_month FROM scores WHERE iteration = 160
