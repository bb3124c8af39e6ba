, valid_rows AS (
    SELECT concat_ws('-', epoch_ms(ts), src_topic, src_partition, src_offset, line_no) AS row_key,
           tokens,
           [tokens[1], tokens[3], tokens[5], tokens[7], tokens[9], tokens[11], tokens[13]] AS labels
    FROM outcomes WHERE outcome = 'valid'
), pairs AS (
    SELECT row_key, tokens, labels, unnest(range(7)) AS i FROM valid_rows
)
SELECT row_key, 'info' AS family, tokens[2 * i + 1] AS qualifier, tokens[2 * i + 2] AS value
FROM pairs
WHERE NOT list_contains(list_slice(labels, i + 2, 7), tokens[2 * i + 1])
