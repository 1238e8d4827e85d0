SELECT *, geoid[1] = '0' AS lossless, count(*) OVER (PARTITION BY layer, short_key) AS zones_with_key
FROM (
    SELECT 'blocks' AS layer, geoid10 AS geoid, right(geoid10, 14) AS short_key FROM census_blocks
    UNION ALL
    SELECT 'groups_' || vintage, geoid, right(geoid, 11) FROM block_groups
)
