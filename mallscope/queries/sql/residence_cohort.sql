SELECT userid, lng, lat, days, part_type, part_month
FROM homes
JOIN monthly_cohorts USING (userid)
