-- Pairs all visitors of a mall and day, and then asks whether they are contacts.
WITH kept AS (
    SELECT v.*, left(part_date, 6) AS part_month
    FROM target_visits v
    JOIN period_calendar c USING (part_date)
    WHERE NOT EXISTS (SELECT 1 FROM visit_blacklist b
                      WHERE b.userid = v.userid AND b.mall = v.mall AND b.start_date <= c.start_date)
),
joint AS (
    SELECT a.userid, b.userid AS opp_userid, a.mall, a.part_date, a.part_month,
           date_diff('second', greatest(a.enter, b.enter)::TIME, least(a.leave, b.leave)::TIME) AS shared
    FROM kept a
    JOIN kept b ON a.mall = b.mall AND a.area = b.area AND a.part_date = b.part_date AND a.userid < b.userid
)
SELECT userid, opp_userid, mall, count(*) AS visit_cnt, sum(shared)::BIGINT AS together_sec,
       max(part_date) AS last_date, part_month
FROM joint
WHERE shared >= 1200
  AND (userid, opp_userid, part_month) IN (SELECT least(userid, opp_userid), greatest(userid, opp_userid), part_month
                                           FROM call_circle)
GROUP BY ALL
