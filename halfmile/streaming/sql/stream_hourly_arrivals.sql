WITH arrivals AS (
    SELECT date_trunc('hour', make_timestamp(epoch_us(received_at))) AS hour_start, line_no, line,
           CASE
               WHEN regexp_full_match(file_name, '[a-z]{2}_(od_(main|aux)|[rw]ac_S(000|[AEI]0[1-3]))_JT0[0-5]_[0-9]{4}\.csv')
                   THEN split_part(file_name, '_', 2)
               WHEN regexp_full_match(file_name, '[a-z]{2}_(xwalk|acs_population|acs_workers|decennial_population)\.csv')
                   THEN file_name[4:-5]
           END AS family
    FROM delivery_lines
)
SELECT hour_start, coalesce(family, 'other') AS family, count(*) FILTER (line_no = 1) AS files_started,
       count(*) FILTER (line_no > 1) AS data_lines, sum(length(line))::BIGINT AS characters
FROM arrivals
GROUP BY 1, 2
