WITH trips AS (
    SELECT year, coalesce(s000, 0) AS jobs, nullif(home.stplc, 9999999) AS lives_in, nullif(job.stplc, 9999999) AS works_in
    FROM od_flows
    LEFT JOIN crosswalk AS home ON home.tabblk2010 = h_geocode
    LEFT JOIN crosswalk AS job ON job.tabblk2010 = w_geocode
    WHERE job_type = 0 AND year IS NOT NULL
)
SELECT stplc, year,
       coalesce(sum(jobs) FILTER (lives_in = works_in), 0)::BIGINT AS live_and_work,
       coalesce(sum(jobs) FILTER (lives_in IS DISTINCT FROM stplc), 0)::BIGINT AS inflow,
       coalesce(sum(jobs) FILTER (works_in IS DISTINCT FROM stplc), 0)::BIGINT AS outflow,
       CASE WHEN live_and_work + outflow > 0 THEN live_and_work / (live_and_work + outflow) END AS self_containment
FROM (SELECT *, unnest(list_distinct([lives_in, works_in])) AS stplc FROM trips)
GROUP BY stplc, year
