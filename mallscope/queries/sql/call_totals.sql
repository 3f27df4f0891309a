-- Each local number's monthly calls, with untruncated means.
SELECT serv_no AS userid, part_month, count(*) AS loc_cnt,
       sum(calling_dur) / nullif(sum(calling_cnt), 0) AS calling_avg,
       sum(called_dur) / nullif(sum(called_cnt), 0) AS called_avg,
       sum(calling_cnt)::BIGINT AS calling_cnt, sum(called_cnt)::BIGINT AS called_cnt,
       sum(calling_dur) / nullif(sum(calling_cnt), 0) / sum(calling_cnt) AS calling_univ,
       sum(one_min_calling_cnt)::BIGINT AS one_min_calling_cnt, sum(local_call_cnt)::BIGINT AS local_call_cnt,
       sum(toll_call_cnt)::BIGINT AS toll_call_cnt, sum(roam_call_cnt)::BIGINT AS roam_call_cnt
FROM voice_by_cell
WHERE home_region_code = '451' AND serv_no BETWEEN '1' AND '2'
GROUP BY serv_no, part_month
