WITH z AS (SELECT userid, part_month, measure, (x - mean) / std AS z FROM call_measures),
outliers AS (
    SELECT userid, part_month
    FROM z
    WHERE measure = 'calling_univ' AND z < -3 OR ends_with(measure, '_cnt') AND z > 3
    UNION
    SELECT userid, part_month
    FROM z a
    JOIN z b USING (userid, part_month)
    WHERE ends_with(a.measure, '_avg') AND b.measure = replace(a.measure, '_avg', '_cnt')
      AND a.z > 3 AND b.z > 1
)
SELECT t.userid, loc_cnt, trunc(calling_avg)::BIGINT AS calling_avg, trunc(called_avg)::BIGINT AS called_avg,
       calling_cnt, called_cnt, calling_univ, one_min_calling_cnt, local_call_cnt, toll_call_cnt,
       roam_call_cnt, t.part_month, o.userid IS NULL AS part_valid
FROM call_totals t
LEFT JOIN outliers o ON o.userid = t.userid AND o.part_month = t.part_month
