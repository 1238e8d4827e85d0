WITH counts AS (
    SELECT h_geocode AS block, year, jt, seg, c000 AS living, 0 AS working FROM rac_counts
    UNION ALL
    SELECT w_geocode, year, jt, seg, 0, c000 FROM wac_counts
)
SELECT CASE WHEN bgrp IS NOT NULL THEN 'group' WHEN trct IS NOT NULL THEN 'tract' WHEN cty IS NOT NULL THEN 'county'
            WHEN st IS NOT NULL THEN 'state' ELSE 'all' END AS level,
       coalesce(bgrp, trct, printf('%05d', cty), printf('%02d', st), 'all') AS area_code,
       year, coalesce(sum(living), 0)::BIGINT AS residents, coalesce(sum(working), 0)::BIGINT AS employees
FROM counts JOIN crosswalk ON tabblk2010 = block
WHERE seg = 'S000' AND jt = 0 AND year IS NOT NULL
GROUP BY year, GROUPING SETS ((bgrp), (trct), (cty), (st), ())
