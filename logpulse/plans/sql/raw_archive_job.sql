, fresh AS (
    SELECT concat_ws('-', epoch_ms(ts), src_topic, src_partition, src_offset, line_no) AS row_key,
           'info' AS family, 'value' AS qualifier, line AS value
    FROM lines WHERE starts_with(line, '用户ID:')
)
SELECT row_key, family, qualifier, value FROM raw_cells
UNION ALL
SELECT * FROM fresh WHERE row_key NOT IN (SELECT row_key FROM raw_cells)
