-- Everyone from whom the located sample is drawn.
SELECT userid, gender, age, birth_date, nation, language, lng, lat, days, part_type, part_month
FROM basic_info_cohort
JOIN homes USING (userid)
