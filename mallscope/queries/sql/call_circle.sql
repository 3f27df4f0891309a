WITH pairs AS (
    SELECT p.*,
           CASE WHEN regexp_full_match(first_call_date, '[0-9]{8}') AND first_call_date >= '0001'
                THEN try_strptime(first_call_date, '%Y%m%d')::DATE END AS first_call,
           CASE WHEN regexp_full_match(last_call_date, '[0-9]{8}') AND last_call_date >= '0001'
                THEN try_strptime(last_call_date, '%Y%m%d')::DATE END AS last_call
    FROM call_pairs p
    JOIN voice_stats a ON a.userid = p.serv_no AND a.part_month = p.part_month AND a.part_valid
    JOIN voice_stats b ON b.userid = p.opp_serv_no AND b.part_month = p.part_month AND b.part_valid
    WHERE serv_no <> opp_serv_no AND length(serv_no) = 11 AND length(opp_serv_no) = 11
      AND starts_with(serv_no, '1') AND starts_with(opp_serv_no, '1')
      AND (opp_region_code = '451' OR opp_region_code > 'I')
)
SELECT serv_no AS userid, opp_serv_no AS opp_userid,
       sum(calling_dur)::BIGINT AS calling_dur, sum(calling_cnt)::BIGINT AS calling_cnt,
       sum(called_dur)::BIGINT AS called_dur, sum(called_cnt)::BIGINT AS called_cnt,
       sum(busy_dur)::BIGINT AS busy_dur, sum(busy_call_cnt)::BIGINT AS busy_cnt,
       sum(idle_dur)::BIGINT AS idle_dur, sum(idle_call_cnt)::BIGINT AS idle_cnt,
       max(call_days) AS call_days, max(last_call) - min(first_call) + 1 AS call_days_span,
       max(call_days) / nullif(max(last_call) - min(first_call) + 1, 0) AS call_dens, part_month
FROM pairs
GROUP BY serv_no, opp_serv_no, part_month
