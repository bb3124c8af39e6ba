SELECT concat_ws('-', epoch_ms(ts), src_topic, src_partition, src_offset, line_no) AS row_key,
       'info' AS family, 'value' AS qualifier, line AS value
FROM lines WHERE starts_with(line, '用户ID:')
