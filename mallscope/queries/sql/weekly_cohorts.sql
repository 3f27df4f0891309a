-- Who is listed in which weekly portrait.
SELECT userid, 'vip' AS part_type, start_date, end_date FROM vip_portrait
UNION ALL
SELECT userid, 'target', start_date, end_date FROM target_portrait
