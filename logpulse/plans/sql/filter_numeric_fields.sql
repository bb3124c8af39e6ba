SELECT src_topic, src_partition, src_offset, line_no, tokens FROM toks
WHERE tokens IS NOT NULL
  AND len([i FOR i IN range(1, len(tokens) - 2, 2)
           IF NOT regexp_full_match(tokens[i + 1], '[0-9]+')]) = 0
