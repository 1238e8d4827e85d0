SELECT layer, count(*) AS features, count_if(missing)::BIGINT AS no_geometry
FROM (
    SELECT 'blocks' AS layer, blk_geom IS NULL AS missing FROM census_blocks
    UNION ALL
    SELECT 'groups_' || vintage, bg_geom IS NULL FROM block_groups
    UNION ALL
    SELECT 'sites', site_geom IS NULL FROM site_points
)
GROUP BY layer
