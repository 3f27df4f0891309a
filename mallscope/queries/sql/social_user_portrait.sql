WITH volumes AS (
    SELECT userid, part_type, part_month, ln(calling_cnt + called_cnt + 1) AS c,
           ln(coalesce(calling_avg, 0) * calling_cnt + coalesce(called_avg, 0) * called_cnt + 1) AS d
    FROM monthly_cohorts
    JOIN voice_stats USING (userid, part_month)
),
scored AS (
    SELECT userid, part_type, part_month,
           CASE WHEN min(d) OVER peers < max(d) OVER peers
                THEN (d - avg(d) OVER peers) / stddev_pop(d) OVER peers END AS score_dur,
           CASE WHEN min(c) OVER peers < max(c) OVER peers
                THEN (c - avg(c) OVER peers) / stddev_pop(c) OVER peers END AS score_cnt
    FROM volumes
    WINDOW peers AS (PARTITION BY part_month)
)
SELECT userid, score_dur, score_cnt, score AS score_pr,
       dense_rank() OVER (PARTITION BY part_month ORDER BY rank) AS rank_l, rank AS rank_g,
       part_type, part_month
FROM scored
JOIN social_pagerank USING (userid, part_month)
