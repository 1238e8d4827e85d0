WITH counts AS (
    SELECT 'acs_population' AS survey, 2013 AS vintage, acs_geoid AS code, pop_tot AS total, moe FROM acs_population
    UNION ALL BY NAME
    SELECT 'acs_workers' AS survey, 2013 AS vintage, acs_geoid AS code, worker_total AS total, imputed, not_imputed
    FROM acs_workers
    UNION ALL BY NAME
    SELECT 'decennial_population' AS survey, 2010 AS vintage, census_geoid AS code, total_pop AS total
    FROM decennial_population
)
SELECT survey, geoid, counts.vintage, total, moe, imputed, not_imputed
FROM counts
JOIN block_groups ON block_groups.vintage = counts.vintage AND geoid = repeat('0', 12 - length(code)) || code
