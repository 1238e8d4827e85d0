WITH zones AS (
    SELECT 'blocks' AS layer, geoid10 AS feature_id, blk_geom AS shape FROM census_blocks
    UNION ALL
    SELECT 'groups_' || vintage, geoid, bg_geom FROM block_groups
), judged AS (
    SELECT layer, feature_id, CASE
        WHEN shape IS NULL THEN 'null'
        WHEN shape.kind IS DISTINCT FROM 'MultiPolygon' THEN 'kind'
        WHEN shape.srid IS DISTINCT FROM 4269 THEN 'srid'
        WHEN coalesce(len(shape.polygons), 0) = 0
            OR len([1 FOR p IN shape.polygons IF coalesce(len(p), 0) = 0]) > 0
            OR len([1 FOR r IN flatten(shape.polygons) IF coalesce(len(r), 0) = 0]) > 0 THEN 'empty'
        WHEN len([1 FOR v IN flatten(flatten(shape.polygons))
                  IF (v.x BETWEEN -130 AND -104 AND v.y BETWEEN 0 AND 84) IS NOT TRUE]) > 0 THEN 'coordinate'
        WHEN len([1 FOR r IN flatten(shape.polygons) IF len(r) < 4 OR r[1] != r[-1]]) > 0 THEN 'ring'
    END AS problem
    FROM zones
    UNION ALL
    SELECT 'sites', site_id::VARCHAR, CASE
        WHEN site_geom IS NULL THEN 'null'
        WHEN site_geom.kind IS DISTINCT FROM 'PointZM' THEN 'kind'
        WHEN site_geom.srid IS DISTINCT FROM 4269 THEN 'srid'
        WHEN (site_geom.x BETWEEN -130 AND -104 AND site_geom.y BETWEEN 0 AND 84) IS NOT TRUE THEN 'coordinate'
    END
    FROM site_points
)
SELECT * FROM judged WHERE problem IS NOT NULL
