, logged AS (
    SELECT concat_ws('-', epoch_ms(ts), src_topic, src_partition, src_offset, line_no) AS row_key, line
    FROM lines WHERE starts_with(line, '用户ID:')
)
SELECT row_key, 'missing' AS status, line, NULL AS stored
FROM logged WHERE row_key NOT IN (SELECT row_key FROM raw_cells)
UNION ALL
SELECT row_key, 'unmatched', NULL, value
FROM raw_cells WHERE row_key NOT IN (SELECT row_key FROM logged)
UNION ALL
SELECT row_key, 'changed', line, value
FROM logged JOIN raw_cells USING (row_key) WHERE line <> value
