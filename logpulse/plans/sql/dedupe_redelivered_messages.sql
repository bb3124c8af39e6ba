SELECT src_topic, src_partition, src_offset, ts, value FROM msgs
