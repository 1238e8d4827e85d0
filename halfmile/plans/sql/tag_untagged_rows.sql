SELECT h_geocode, c000, createdate, year, jt, seg FROM rac_counts WHERE year IS NOT NULL
UNION ALL
SELECT h_geocode, c000, createdate, 2013, 0, 'S000' FROM rac_counts WHERE year IS NULL
