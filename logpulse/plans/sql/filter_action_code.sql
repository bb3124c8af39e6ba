SELECT src_topic, src_partition, src_offset, line_no, tokens FROM toks
WHERE tokens IS NOT NULL AND tokens[len(tokens)] IN ('0', '1', '2', '3')
