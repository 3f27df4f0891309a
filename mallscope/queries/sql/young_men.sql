SELECT * FROM basic_info_cohort WHERE age BETWEEN 26 AND 35 AND gender = '1'
