SELECT src_topic, src_partition, src_offset, line_no, ts, line FROM lines WHERE length(line) > 4
