SELECT * EXCLUDE (start_date, end_date), 'vip' AS part_type, start_date, end_date FROM features_vip
UNION ALL
SELECT * EXCLUDE (start_date, end_date), 'target', start_date, end_date FROM features_target
