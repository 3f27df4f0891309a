SELECT *, count(*) OVER (PARTITION BY userid, part_month) = 2 AS in_both
FROM (SELECT DISTINCT userid, part_type, start_date[1:6] AS part_month FROM weekly_cohorts)
