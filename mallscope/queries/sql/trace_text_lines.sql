SELECT part_date,
       array_to_string([coalesce(regexp_replace(v, '[|\r\n]', ' ', 'g'), '\N')
                        FOR v IN [part_date, iccid1, iccid2, userid, baseid, basein,
                                  startt::VARCHAR, endt::VARCHAR, level::VARCHAR]], '|') AS line
FROM signal_trace
