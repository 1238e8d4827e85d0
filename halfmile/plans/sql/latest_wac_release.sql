SELECT w_geocode, year, jt, seg, c000, createdate,
       count(*) OVER (PARTITION BY w_geocode, year, jt, seg) - 1 AS rows_dropped
FROM wac_counts
WHERE w_geocode IS NOT NULL AND year IS NOT NULL AND jt IS NOT NULL AND seg IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY w_geocode, year, jt, seg ORDER BY createdate DESC NULLS LAST, c000 DESC NULLS LAST) = 1
