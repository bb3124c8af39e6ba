, fresh AS (
    SELECT concat_ws('-', epoch_ms(ts), src_topic, src_partition, src_offset, line_no) AS row_key, line AS value
    FROM lines WHERE starts_with(line, '用户ID:')
), cells AS (
    SELECT row_key, value FROM raw_cells
    UNION ALL
    SELECT * FROM fresh WHERE row_key NOT IN (SELECT row_key FROM raw_cells)
), split_cells AS (
    SELECT string_split(row_key, '-')[1] AS millis, string_split_regex(rtrim(value, ',|:'), '[,|:]') AS tokens
    FROM cells WHERE starts_with(value, '用户ID:')
), valid_cells AS (
    SELECT CASE WHEN regexp_full_match(millis, '[0-9]{1,13}') THEN CAST(make_timestamp(CAST(millis AS BIGINT) * 1000) AS DATE) END AS day, tokens
    FROM split_cells
    WHERE len(tokens) = 14 AND tokens[14] IN ('0', '1', '2', '3')
      AND len(list_filter([tokens[2], tokens[4], tokens[6], tokens[8], tokens[10], tokens[12]],
                          lambda x: regexp_full_match(x, '[0-9]+'))) = 6
)
SELECT day, count(*) AS actions, count(DISTINCT tokens[2]) AS users, count(DISTINCT tokens[8]) AS merchants
FROM valid_cells GROUP BY day
