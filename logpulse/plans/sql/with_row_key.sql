SELECT src_topic, src_partition, src_offset, line_no,
       concat_ws('-', epoch_ms(ts), src_topic, src_partition, src_offset, line_no) AS row_key,
       line
FROM lines WHERE starts_with(line, '用户ID:')
