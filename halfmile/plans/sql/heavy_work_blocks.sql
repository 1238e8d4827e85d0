SELECT w_geocode, count(*) AS flow_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM od_flows
WHERE w_geocode IS NOT NULL
GROUP BY w_geocode
QUALIFY 1000 * flow_rows >= total_rows
