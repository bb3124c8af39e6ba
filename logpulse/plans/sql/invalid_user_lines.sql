SELECT src_topic, src_partition, src_offset, line_no, ts, line, outcome AS reason
FROM outcomes WHERE outcome IN ('arity', 'action', 'numeric')
