-- One row per number and defined log measure, with the month's mean and deviation (null if all are equal).
WITH logs AS (
    SELECT userid, part_month,
           unnest(['calling_avg', 'called_avg', 'calling_cnt', 'called_cnt', 'one_min_calling_cnt',
                   'loc_cnt', 'calling_univ']) AS measure,
           unnest([ln(calling_avg + 1), ln(called_avg + 1), ln(calling_cnt + 1), ln(called_cnt + 1),
                   ln(one_min_calling_cnt + 1), ln(loc_cnt + 1), ln(nullif(calling_univ, 0))]) AS x
    FROM call_totals
)
SELECT *, avg(x) OVER peers AS mean,
       CASE WHEN min(x) OVER peers < max(x) OVER peers THEN stddev_pop(x) OVER peers END AS std
FROM logs
WHERE x IS NOT NULL
WINDOW peers AS (PARTITION BY part_month, measure)
