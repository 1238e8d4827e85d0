SELECT year, job_type, home.cty AS home_cty, job.cty AS work_cty,
       count(*) AS flow_rows, sum(coalesce(s000, 0))::BIGINT AS jobs
FROM (SELECT DISTINCT * FROM od_flows WHERE year IS NOT NULL AND job_type IS NOT NULL)
LEFT JOIN crosswalk AS home ON home.tabblk2010 = h_geocode
LEFT JOIN crosswalk AS job ON job.tabblk2010 = w_geocode
GROUP BY ALL
