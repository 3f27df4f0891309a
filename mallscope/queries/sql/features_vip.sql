SELECT * EXCLUDE (part_type, described) REPLACE (coalesce(age_sim, 0) AS age_sim)
FROM cluster_comparisons
WHERE part_type = 'vip'
