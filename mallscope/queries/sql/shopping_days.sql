-- The days at a mapped mall that pass the noise rule, with their calendar periods.
SELECT *
FROM mall_day_stats
JOIN period_calendar USING (part_date)
WHERE length(userid) = 11
  AND enter BETWEEN '09:00:00' AND '21:59:59' AND leave BETWEEN '09:00:00' AND '21:59:59'
  AND dura BETWEEN 20 AND 600 AND dura_avg >= 1 AND base_uniq_cnt >= 2
