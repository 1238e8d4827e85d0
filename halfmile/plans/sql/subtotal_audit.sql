WITH areas AS (
    SELECT 'rac_counts' AS source, * FROM rac_counts
    UNION ALL BY NAME
    SELECT 'wac_counts' AS source, * FROM wac_counts
), checks AS (
    SELECT 'od_flows' AS source, year, s000 AS whole, unnest(['sa', 'se', 'si']) AS breakdown,
           unnest([[sa01, sa02, sa03], [se01, se02, se03], [si01, si02, si03]]) AS parts
    FROM od_flows
    UNION ALL
    SELECT source, year, c000, unnest(['ca', 'ce', 'cns', 'cr', 'ct', 'cs']),
           unnest([[ca01, ca02, ca03], [ce01, ce02, ce03], [*COLUMNS('^cns')],
                   [cr01, cr02, cr03, cr04, cr05, cr07], [ct01, ct02], [cs01, cs02]])
    FROM areas
), gaps AS (
    SELECT *, CASE WHEN list_count(parts) = len(parts) THEN abs(whole - list_sum(parts)) END AS gap FROM checks
)
SELECT source, year, breakdown, count(*) AS rows_checked, count(*) - count(gap) AS rows_incomplete,
       count(*) FILTER (gap > 0) AS rows_wrong, coalesce(sum(gap), 0)::BIGINT AS jobs_off
FROM gaps
GROUP BY ALL
