-- Areas are taken on the sphere that has the area of the GRS80 ellipsoid, which is good to a millionth.
WITH usable AS (
    SELECT geoid, vintage, unnest(bg_geom.polygons) AS polygon
    FROM block_groups
    WHERE bg_geom.kind = 'MultiPolygon' AND bg_geom.srid = 4269
      AND len([1 FOR p IN bg_geom.polygons IF coalesce(len(p), 0) = 0]) = 0
      AND len([1 FOR r IN flatten(bg_geom.polygons) IF (len(r) >= 4 AND r[1] = r[-1]) IS NOT TRUE]) = 0
      AND len([1 FOR v IN flatten(flatten(bg_geom.polygons))
               IF (v.x BETWEEN -130 AND -104 AND v.y BETWEEN 0 AND 84) IS NOT TRUE]) = 0
), rings AS (
    SELECT geoid, vintage, unnest(polygon) AS ring, generate_subscripts(polygon, 1) AS ring_no,
           0.0818191910428158::DOUBLE AS e
    FROM usable
), on_sphere AS (
    SELECT *, [tan(asin((s / (1 - (e * s) ^ 2) + atanh(e * s) / e) / (1 / (1 - e ^ 2) + atanh(e) / e)) / 2)
               FOR s IN [sin(radians(v.y)) FOR v IN ring]] AS t
    FROM rings
), areas AS (
    SELECT geoid, vintage, 6371007.180884::DOUBLE ^ 2 * sum(IF(ring_no = 1, 2, -2) * abs(list_sum([
        atan(tan(radians(ring[i + 1].x - ring[i].x) / 2) * (t[i] + t[i + 1]) / (1 + t[i] * t[i + 1]))
        FOR i IN range(1, len(ring))]))) AS sqmeters
    FROM on_sphere
    GROUP BY geoid, vintage
), counts AS (
    SELECT 'acs_population' AS survey, 2013 AS vintage, acs_geoid AS code, pop_tot AS total FROM acs_population
    UNION ALL
    SELECT 'acs_workers', 2013, acs_geoid, worker_total FROM acs_workers
    UNION ALL
    SELECT 'decennial_population', 2010, census_geoid, total_pop FROM decennial_population
)
SELECT survey, geoid, counts.vintage, total, sqmeters, total * 1e6 / nullif(sqmeters, 0) AS per_sq_km
FROM counts
JOIN areas ON areas.vintage = counts.vintage AND geoid = repeat('0', 12 - length(code)) || code
