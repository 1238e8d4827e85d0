SELECT area_type, area_code, year, coalesce(sum(c000), 0)::BIGINT AS jobs, coalesce(sum(ce01), 0)::BIGINT AS low_wage_jobs,
       CASE WHEN jobs > 0 THEN low_wage_jobs / jobs END AS low_wage_share
FROM wac_counts
JOIN (
    SELECT tabblk2010, area_type, area_code
    FROM crosswalk
    UNPIVOT INCLUDE NULLS (area_code FOR area_type IN (cbsa, zcta, stplc, stcd114, stsldl, stsldu, stschool, stwib))
) ON tabblk2010 = w_geocode
WHERE seg = 'S000' AND jt = 0 AND year IS NOT NULL
GROUP BY area_type, area_code, year
