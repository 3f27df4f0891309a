SELECT *
FROM (SELECT userid, hour, sum(flow)::BIGINT AS flow, part_type, start_date, end_date
      FROM app_usage_hourly
      JOIN trace_weeks ON part_date BETWEEN start_date AND end_date
      WHERE starts_with(appid, 'C') AND hour IS NOT NULL AND flow IS NOT NULL
      GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY userid, part_type, start_date ORDER BY flow DESC, hour) = 1
