WITH pairs AS (
    SELECT home.trct AS home_tract, job.trct AS work_tract, sum(s000)::BIGINT AS jobs
    FROM od_flows
    JOIN crosswalk AS home ON home.tabblk2010 = h_geocode
    JOIN crosswalk AS job ON job.tabblk2010 = w_geocode
    WHERE year = 2013 AND job_type = 0 AND s000 > 0
    GROUP BY ALL
)
SELECT home_tract, (row_number() OVER (PARTITION BY home_tract ORDER BY jobs DESC, work_tract))::INTEGER AS position,
       work_tract, jobs, jobs / sum(jobs) OVER (PARTITION BY home_tract) AS share
FROM pairs
QUALIFY position <= 5
