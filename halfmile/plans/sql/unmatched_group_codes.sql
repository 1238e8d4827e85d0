WITH surveys (survey, vintage) AS (
    VALUES ('acs_population', 2013), ('acs_workers', 2013), ('decennial_population', 2010)
), usable AS (
    SELECT survey, geoid
    FROM block_groups JOIN surveys USING (vintage)
    WHERE bg_geom.kind = 'MultiPolygon' AND bg_geom.srid = 4269 AND len(bg_geom.polygons) > 0
      AND len([1 FOR p IN bg_geom.polygons IF coalesce(len(p), 0) = 0]) = 0
      AND len([1 FOR r IN flatten(bg_geom.polygons) IF (len(r) >= 4 AND r[1] = r[-1]) IS NOT TRUE]) = 0
      AND len([1 FOR v IN flatten(flatten(bg_geom.polygons))
               IF (v.x BETWEEN -130 AND -104 AND v.y BETWEEN 0 AND 84) IS NOT TRUE]) = 0
), counts AS (
    SELECT survey, repeat('0', 12 - length(code)) || code AS geoid, count(*) AS row_count, sum(people) AS people
    FROM (
        SELECT 'acs_population' AS survey, acs_geoid AS code, pop_tot AS people FROM acs_population
        UNION ALL SELECT 'acs_workers', acs_geoid, worker_total FROM acs_workers
        UNION ALL SELECT 'decennial_population', census_geoid, total_pop FROM decennial_population
    )
    GROUP BY ALL
)
SELECT survey, geoid,
       CASE WHEN usable.geoid IS NULL THEN 'no_shape' WHEN counts.row_count IS NULL THEN 'no_counts'
            WHEN counts.row_count > 1 THEN 'repeated' END AS problem,
       coalesce(counts.row_count, 0) AS row_count, coalesce(counts.people, 0)::BIGINT AS people
FROM counts FULL JOIN usable USING (survey, geoid)
WHERE problem IS NOT NULL
