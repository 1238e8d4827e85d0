WITH present AS (
    SELECT DISTINCT batch_id, file_name
    FROM delivery_lines
    WHERE regexp_full_match(file_name, '[a-z]{2}_(od_(main|aux)|[rw]ac_S(000|[AEI]0[1-3]))_JT0[0-5]_[0-9]{4}\.csv')
), begun AS (
    SELECT DISTINCT batch_id, file_name[:2] AS state, split_part(file_name, '_', 2) AS family, file_name[-8:-5] AS digits
    FROM present
), variants AS (
    SELECT *, unnest(IF(family = 'od', ['main', 'aux'],
                        ['S000', 'SA01', 'SA02', 'SA03', 'SE01', 'SE02', 'SE03', 'SI01', 'SI02', 'SI03'])) AS variant
    FROM begun
), full_sets AS (
    SELECT batch_id, concat_ws('_', state, family, variant, 'JT0' || unnest(range(6)), digits || '.csv') AS file_name,
           state, family, digits::INTEGER AS year
    FROM variants
)
SELECT * FROM full_sets ANTI JOIN present USING (batch_id, file_name)
