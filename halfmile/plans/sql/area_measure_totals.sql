SELECT side, year, jt, seg, measure, sum(jobs)::BIGINT AS total, count(*) FILTER (jobs IS NULL) AS null_rows
FROM (
    SELECT 'residents' AS side, year, jt, seg, measure, jobs
    FROM rac_counts UNPIVOT INCLUDE NULLS (jobs FOR measure IN (COLUMNS('^c.*[0-9]$')))
    UNION ALL
    SELECT 'employees', year, jt, seg, measure, jobs
    FROM wac_counts UNPIVOT INCLUDE NULLS (jobs FOR measure IN (COLUMNS('^c.*[0-9]$')))
)
GROUP BY ALL
