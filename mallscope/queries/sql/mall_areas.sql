SELECT store, lng, lat,
       CASE WHEN lng > 126.457 AND lng < 126.565 AND lat > 45.795 AND lat < 45.837 THEN 'songbei'
            WHEN lng > 126.550 AND lng < 126.605 AND lat > 45.680 AND lat < 45.895 THEN 'shida'
            WHEN lng > 126.522 AND lng < 126.707 AND lat > 45.691 AND lat < 45.801 THEN 'center'
            ELSE 'other' END AS area
FROM malls
