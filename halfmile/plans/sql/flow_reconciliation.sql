WITH flows AS (
    SELECT 'residents' AS side, h_geocode AS geocode, year, job_type, sum(s000) AS jobs FROM od_flows GROUP BY ALL
    UNION ALL
    SELECT 'employees', w_geocode, year, job_type, sum(s000) FROM od_flows GROUP BY ALL
), areas AS (
    SELECT 'residents' AS side, h_geocode AS geocode, year, jt AS job_type, sum(c000) AS jobs
    FROM rac_counts WHERE seg = 'S000' GROUP BY ALL
    UNION ALL
    SELECT 'employees', w_geocode, year, jt, sum(c000) FROM wac_counts WHERE seg = 'S000' GROUP BY ALL
)
SELECT side, geocode, year, job_type, coalesce(flows.jobs, 0)::BIGINT AS flow_jobs,
       coalesce(areas.jobs, 0)::BIGINT AS area_jobs, flow_jobs - area_jobs AS difference
FROM flows FULL JOIN areas USING (side, geocode, year, job_type)
WHERE geocode IS NOT NULL AND year IS NOT NULL AND job_type IS NOT NULL AND difference != 0
