SELECT part_month, measure, k::INT AS k, count(*) AS value_cnt, any_value(mean) AS mean,
       coalesce(any_value(std), 0) AS std,
       count(*) FILTER (if(measure = 'calling_univ', x < mean - k * std, x > mean + k * std)) AS beyond_cnt
FROM (SELECT *, unnest(range(5)) AS k FROM call_measures)
GROUP BY part_month, measure, k
