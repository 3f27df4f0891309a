-- Every pair of a member and a core customer in one family, summed per member.
WITH filed AS (
    SELECT f[1] AS part_date, f[2] AS family_id, f[6] AS userid,
           [CASE WHEN regexp_full_match(v, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND v >= '0001' THEN try_cast(v AS DATE) END
            FOR v IN [f[9], f[12]]] AS ends
    FROM (SELECT string_split(line, '|') AS f FROM feed_lines WHERE feed = 'family')
    WHERE len(f) = 12 AND regexp_full_match(f[1], '[0-9]{8}') AND try_strptime(f[1], '%Y%m%d') IS NOT NULL
), members AS (
    SELECT DISTINCT start_date, end_date, family_id, userid
    FROM (SELECT DISTINCT start_date, end_date FROM vip_portrait) AS weeks, filed
    WHERE part_date = (SELECT max(part_date) FROM filed WHERE part_date <= weeks.end_date)
      AND family_id <> '' AND length(userid) = 11
      AND coalesce(least(ends[1], ends[2]) > strptime(end_date, '%Y%m%d'), true)
), pairs AS (
    SELECT DISTINCT member.userid, core.userid AS customer, core.loyalty, core.cnt_w, core.start_date, core.end_date
    FROM members AS member
    JOIN members AS kin USING (start_date, family_id)
    JOIN vip_portrait AS core ON core.userid = kin.userid AND core.start_date = kin.start_date
)
SELECT userid, count(*) AS core_cnt, max(loyalty) AS loyalty_max, sum(cnt_w)::BIGINT AS visit_cnt, start_date, end_date
FROM pairs ANTI JOIN vip_portrait USING (userid, start_date)
GROUP BY userid, start_date, end_date
