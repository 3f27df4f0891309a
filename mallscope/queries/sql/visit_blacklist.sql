SELECT userid, mall, count(*) AS visit_cnt, min(part_date) AS min_date, start_date, end_date
FROM target_visits
JOIN period_calendar USING (part_date)
GROUP BY userid, mall, start_date, end_date
HAVING count(*) > 4
