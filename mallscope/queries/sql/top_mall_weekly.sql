SELECT userid, start_date, mall, cnt AS visit_cnt,
       count(*) OVER (PARTITION BY userid, start_date) AS distinct_malls, cnt / mall_cnt AS visit_share
FROM weekly_mall_visits
QUALIFY row_number() OVER (PARTITION BY userid, start_date ORDER BY cnt DESC, mall) = 1
