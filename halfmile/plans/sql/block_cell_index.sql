WITH usable AS (
    SELECT geoid10, flatten(flatten(blk_geom.polygons)) AS vertices
    FROM census_blocks
    WHERE blk_geom.kind = 'MultiPolygon' AND blk_geom.srid = 4269 AND len(blk_geom.polygons) > 0
      AND len([1 FOR p IN blk_geom.polygons IF coalesce(len(p), 0) = 0]) = 0
      AND len([1 FOR r IN flatten(blk_geom.polygons) IF (len(r) >= 4 AND r[1] = r[-1]) IS NOT TRUE]) = 0
      AND len([1 FOR v IN flatten(flatten(blk_geom.polygons))
               IF (v.x BETWEEN -130 AND -104 AND v.y BETWEEN 0 AND 84) IS NOT TRUE]) = 0
), boxes AS (
    SELECT geoid10, min(v.x) AS xmin, min(v.y) AS ymin, max(v.x) AS xmax, max(v.y) AS ymax
    FROM (SELECT geoid10, unnest(vertices) AS v FROM usable)
    GROUP BY geoid10
), strips AS (
    SELECT *, unnest(generate_series(floor(64 * xmin)::BIGINT, floor(64 * xmax)::BIGINT))::INTEGER AS cell_x FROM boxes
)
SELECT geoid10, cell_x, unnest(generate_series(floor(64 * ymin)::BIGINT, floor(64 * ymax)::BIGINT))::INTEGER AS cell_y,
       xmin, ymin, xmax, ymax
FROM strips
