WITH files AS (
    SELECT batch_id, file_name, count(*) FILTER (line_no > 1) AS data_lines, max(received_at) AS received_at,
           string_split(file_name[:-5], '_') AS parts,
           CASE
               WHEN regexp_full_match(file_name, '[a-z]{2}_(od_(main|aux)|[rw]ac_S(000|[AEI]0[1-3]))_JT0[0-5]_[0-9]{4}\.csv')
                   THEN split_part(file_name, '_', 2)
               WHEN regexp_full_match(file_name, '[a-z]{2}_(xwalk|acs_population|acs_workers|decennial_population)\.csv')
                   THEN file_name[4:-5]
           END AS family
    FROM delivery_lines
    GROUP BY batch_id, file_name
)
SELECT batch_id, file_name, family,
       CASE WHEN family IS NOT NULL THEN parts[1] END AS state,
       CASE WHEN family IN ('od', 'rac', 'wac') THEN parts[5]::INTEGER END AS year,
       CASE WHEN family = 'od' THEN IF(parts[3] = 'main', 1, 2)
            WHEN family IN ('rac', 'wac') THEN parts[4][3:]::INTEGER END AS jt,
       CASE WHEN family IN ('rac', 'wac') THEN parts[3] END AS seg,
       CASE WHEN family IN ('od', 'rac', 'wac') THEN parts[4][3:]::INTEGER END AS job_type,
       data_lines, make_timestamp(epoch_us(received_at)) AS received_at
FROM files
