SELECT userid, (endt - startt) // 1000 AS dura_sec, store AS mall, area, startt, endt, level, part_date
FROM signal_trace
JOIN (SELECT DISTINCT baseid, store, area FROM cell_mall_match) USING (baseid)
WHERE length(userid) = 11
  AND hour(epoch_ms(startt + 28800000)) BETWEEN 9 AND 21
  AND hour(epoch_ms(endt + 28800000)) BETWEEN 9 AND 21
  AND endt - startt BETWEEN 30000 AND 7200000
