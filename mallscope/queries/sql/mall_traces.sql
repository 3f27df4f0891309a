SELECT userid, baseid, startt, endt, level, part_date, mall AS part_mall
FROM signal_trace
JOIN (SELECT DISTINCT mall, baseid FROM mall_cell_info) USING (baseid)
