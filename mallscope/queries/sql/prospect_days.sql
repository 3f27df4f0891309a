-- The days on which a user is a prospect, or was one six days earlier.
SELECT userid, part_date FROM weekly_prospects JOIN period_calendar USING (start_date)
UNION
SELECT userid, strftime(strptime(start_date, '%Y%m%d')::DATE + unnest(range(6, 13))::INT, '%Y%m%d')
FROM weekly_prospects
