WITH tracts AS (
    SELECT st, trct, industry, sum(held)::BIGINT AS jobs
    FROM (SELECT * FROM wac_counts WHERE seg = 'S000' AND jt = 0 AND year = 2013) UNPIVOT (held FOR industry IN (COLUMNS('^cns')))
    JOIN crosswalk ON tabblk2010 = w_geocode
    WHERE held > 0
    GROUP BY ALL
)
SELECT trct, industry, jobs,
       (jobs / sum(jobs) OVER (PARTITION BY trct))
           / (sum(jobs) OVER (PARTITION BY st, industry) / sum(jobs) OVER (PARTITION BY st)) AS quotient
FROM tracts
