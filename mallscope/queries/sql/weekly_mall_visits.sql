-- One row per entry of the weekly mall lists.
SELECT userid, start_date, mall_cnt, entry.mall, entry.cnt
FROM (SELECT userid, start_date, mall_cnt, unnest(mall_list) AS entry FROM visit_weekly)
