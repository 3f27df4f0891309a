SELECT userid, gender, age, birth_date, nation, language, part_type, part_month
FROM monthly_cohorts
JOIN basic_info USING (userid, part_month)
