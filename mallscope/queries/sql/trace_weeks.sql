-- The weeks of the traces, numbered from 1.
SELECT *, row_number() OVER (ORDER BY start_date) AS week_no
FROM (SELECT DISTINCT start_date, end_date, pre_start, week_month FROM period_calendar)
