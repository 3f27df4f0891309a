-- The good lines of the staged residence feed.
SELECT f[1] AS userid, f[2]::DOUBLE AS lng, f[3]::DOUBLE AS lat, f[4]::INT AS days
FROM (SELECT [trim(piece, ' ' || chr(9)) FOR piece IN string_split(line, '|')] AS f
      FROM feed_lines
      WHERE feed = 'residence')
WHERE regexp_full_match(f[2], '[+-]?[0-9]+(\.[0-9]+)?') AND regexp_full_match(f[3], '[+-]?[0-9]+(\.[0-9]+)?')
  AND regexp_full_match(f[4], '[+-]?[0-9]+') AND try_cast(f[4] AS INT) IS NOT NULL
