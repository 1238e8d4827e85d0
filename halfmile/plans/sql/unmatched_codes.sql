WITH usable AS (
    SELECT geoid10, flatten(flatten(blk_geom.polygons)) AS vertices
    FROM census_blocks
    WHERE blk_geom.kind = 'MultiPolygon' AND blk_geom.srid = 4269 AND len(blk_geom.polygons) > 0
      AND len([1 FOR p IN blk_geom.polygons IF coalesce(len(p), 0) = 0]) = 0
      AND len([1 FOR r IN flatten(blk_geom.polygons) IF (len(r) >= 4 AND r[1] = r[-1]) IS NOT TRUE]) = 0
      AND len([1 FOR v IN flatten(flatten(blk_geom.polygons))
               IF (v.x BETWEEN -130 AND -104 AND v.y BETWEEN 0 AND 84) IS NOT TRUE]) = 0
), codes AS (
    SELECT 'rac' AS source, h_geocode AS geocode FROM rac_counts
    UNION ALL SELECT 'wac', w_geocode FROM wac_counts
    UNION ALL SELECT 'od_home', h_geocode FROM od_flows
    UNION ALL SELECT 'od_work', w_geocode FROM od_flows
)
SELECT source, geocode, geoid10 IS NOT NULL AS has_shape, tabblk2010 IS NOT NULL AS in_crosswalk, count(*) AS row_count
FROM codes
LEFT JOIN usable ON geoid10 = geocode
LEFT JOIN crosswalk ON tabblk2010 = geocode
WHERE geoid10 IS NULL OR tabblk2010 IS NULL
GROUP BY ALL
