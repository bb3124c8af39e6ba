-- Shared steps of the expected-result SQL (DuckDB), written independently of the
-- Spark code: distinct messages, their lines, each line's outcome, and the
-- valid user actions. Every query file continues this WITH list.
WITH msgs AS (
    SELECT DISTINCT src_topic, src_partition, src_offset, ts, value
    FROM log_messages
),
pieces AS (
    SELECT src_topic, src_partition, src_offset, ts,
           string_split(regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), chr(10)) AS parts
    FROM msgs
    WHERE value IS NOT NULL
),
lines AS (
    SELECT src_topic, src_partition, src_offset, ts,
           CAST(generate_subscripts(parts, 1) - 1 AS INTEGER) AS line_no,
           unnest(parts) AS line
    FROM pieces
),
toks AS (
    SELECT *,
           CASE WHEN starts_with(line, '用户ID:')
                THEN string_split_regex(rtrim(line, ',|:'), '[,|:]') END AS tokens
    FROM lines
),
outcomes AS (
    SELECT src_topic, src_partition, src_offset, line_no, ts, line, tokens,
           CASE WHEN length(line) <= 4 THEN 'short'
                WHEN starts_with(line, '用户ID:') THEN
                     CASE WHEN len(tokens) <> 14 THEN 'arity'
                          WHEN tokens[14] NOT IN ('0', '1', '2', '3') THEN 'action'
                          WHEN NOT (regexp_full_match(tokens[2], '[0-9]+')
                                    AND regexp_full_match(tokens[4], '[0-9]+')
                                    AND regexp_full_match(tokens[6], '[0-9]+')
                                    AND regexp_full_match(tokens[8], '[0-9]+')
                                    AND regexp_full_match(tokens[10], '[0-9]+')
                                    AND regexp_full_match(tokens[12], '[0-9]+')) THEN 'numeric'
                          ELSE 'valid' END
                WHEN starts_with(line, '商家ID:') THEN 'merchant'
                WHEN starts_with(line, '错误ID:') THEN 'error'
                ELSE 'unknown' END AS outcome
    FROM toks
),
actions AS (
    SELECT src_topic, src_partition, src_offset, line_no, ts,
           tokens[2] AS user_id, tokens[4] AS item_id, tokens[6] AS cat_id,
           tokens[8] AS merchant_id, tokens[10] AS brand_id, tokens[12] AS aux,
           tokens[14] AS action_type
    FROM outcomes
    WHERE outcome = 'valid'
)
