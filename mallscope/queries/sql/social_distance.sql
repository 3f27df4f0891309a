WITH shares AS (
    SELECT *, 1 - 60 * busy_dur / nullif(calling_dur + called_dur, 0) AS t,
           1 - busy_cnt / nullif(calling_cnt + called_cnt, 0) AS n
    FROM call_circle
),
measures AS (
    SELECT *, round(calling_dur * t / nullif(calling_cnt, 0), 9) AS out_length,
           round(calling_cnt * n, 9) AS out_calls,
           round(called_dur * t / nullif(called_cnt, 0), 9) AS in_length, round(called_cnt * n, 9) AS in_calls
    FROM shares
),
ranks AS (
    SELECT userid, opp_userid, part_month,
           rank() OVER (caller ORDER BY out_length DESC NULLS LAST) AS calling_avg_r,
           rank() OVER (caller ORDER BY out_calls DESC NULLS LAST) AS calling_cnt_r,
           rank() OVER (caller ORDER BY call_days DESC, call_days_span NULLS FIRST) AS calling_days_r,
           rank() OVER (callee ORDER BY in_length DESC NULLS LAST) AS called_avg_r,
           rank() OVER (callee ORDER BY in_calls DESC NULLS LAST) AS called_cnt_r,
           rank() OVER (callee ORDER BY call_days DESC, call_days_span NULLS FIRST) AS called_days_r
    FROM measures
    WINDOW caller AS (PARTITION BY part_month, userid), callee AS (PARTITION BY part_month, opp_userid)
),
scored AS (
    SELECT *, 2 / (3 / (1 / calling_avg_r + 1 / calling_cnt_r + 1 / calling_days_r)
                   + 3 / (1 / called_avg_r + 1 / called_cnt_r + 1 / called_days_r)) AS call_score
    FROM ranks
)
SELECT userid, opp_userid,
       row_number() OVER (PARTITION BY part_month, userid ORDER BY round(call_score, 9) DESC, opp_userid)
           AS score_r,
       call_score, calling_avg_r, calling_cnt_r, calling_days_r, called_avg_r, called_cnt_r, called_days_r,
       part_month
FROM scored
