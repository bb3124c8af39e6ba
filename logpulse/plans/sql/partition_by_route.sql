SELECT src_topic, src_partition, src_offset, line_no, ts, line,
       CASE WHEN starts_with(line, '用户ID:') THEN 'user'
            WHEN starts_with(line, '商家ID:') THEN 'merchant'
            WHEN starts_with(line, '错误ID:') THEN 'error'
            ELSE 'unknown' END AS route
FROM lines WHERE length(line) > 4
