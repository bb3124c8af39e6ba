SELECT src_topic, src_partition, src_offset, line_no, line, outcome FROM outcomes
