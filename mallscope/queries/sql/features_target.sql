SELECT * EXCLUDE (part_type, described)
FROM cluster_comparisons
WHERE part_type = 'target' AND described
