, cells AS (
    SELECT string_split_regex(rtrim(value, ',|:'), '[,|:]') AS tokens
    FROM raw_cells WHERE starts_with(value, '用户ID:')
), valid_cells AS (
    SELECT tokens FROM cells
    WHERE len(tokens) = 14 AND tokens[14] IN ('0', '1', '2', '3')
      AND len(list_filter([tokens[2], tokens[4], tokens[6], tokens[8], tokens[10], tokens[12]],
                          lambda x: regexp_full_match(x, '[0-9]+'))) = 6
), ids AS (
    SELECT 'merchant' AS counter, tokens[8] AS id, tokens[14] AS action FROM valid_cells
    UNION ALL
    SELECT 'brand', tokens[10], tokens[14] FROM valid_cells
)
SELECT counter, id,
       count(*) FILTER (WHERE action = '0') AS click,
       count(*) FILTER (WHERE action = '1') AS "add",
       count(*) FILTER (WHERE action = '2') AS buy,
       count(*) FILTER (WHERE action = '3') AS favor
FROM ids GROUP BY counter, id
