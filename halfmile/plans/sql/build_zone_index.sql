WITH zones AS (
    SELECT 'blocks' AS layer, blk_geom AS shape FROM census_blocks
    UNION ALL
    SELECT 'groups_' || vintage, bg_geom FROM block_groups
), judged AS (
    SELECT layer, CASE
        WHEN shape.kind = 'MultiPolygon' AND shape.srid = 4269 AND len(shape.polygons) > 0
            AND len([1 FOR p IN shape.polygons IF coalesce(len(p), 0) = 0]) = 0
            AND len([1 FOR r IN flatten(shape.polygons) IF (len(r) >= 4 AND r[1] = r[-1]) IS NOT TRUE]) = 0
            AND len([1 FOR v IN flatten(flatten(shape.polygons))
                     IF (v.x BETWEEN -130 AND -104 AND v.y BETWEEN 0 AND 84) IS NOT TRUE]) = 0
        THEN flatten(flatten(shape.polygons))
    END AS vertices
    FROM zones
)
SELECT layer, count(vertices) AS zones, count(*) - count(vertices) AS unusable,
       min(list_min([v.x FOR v IN vertices])) AS xmin, min(list_min([v.y FOR v IN vertices])) AS ymin,
       max(list_max([v.x FOR v IN vertices])) AS xmax, max(list_max([v.y FOR v IN vertices])) AS ymax
FROM judged
GROUP BY layer
