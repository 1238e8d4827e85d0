SELECT year, job_type, home.cty AS home_cty, job.cty AS work_cty,
       sum(coalesce(s000, 0))::BIGINT AS jobs, sum(coalesce(se01, 0))::BIGINT AS low_wage_jobs,
       sum(coalesce(se02, 0))::BIGINT AS mid_wage_jobs, sum(coalesce(se03, 0))::BIGINT AS high_wage_jobs
FROM od_flows
LEFT JOIN crosswalk AS home ON home.tabblk2010 = h_geocode
LEFT JOIN crosswalk AS job ON job.tabblk2010 = w_geocode
WHERE year IS NOT NULL AND job_type IS NOT NULL
GROUP BY ALL
