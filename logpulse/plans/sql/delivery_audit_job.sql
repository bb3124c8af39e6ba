, placed AS (
    SELECT *, max(ts) OVER (PARTITION BY src_topic, src_partition ORDER BY src_offset
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
    FROM msgs
), delivered AS (
    SELECT src_topic, src_partition, count(*) AS deliveries FROM log_messages GROUP BY ALL
)
SELECT src_topic, src_partition, count(*) AS messages, any_value(deliveries) - count(*) AS copies,
       min(src_offset) AS first_offset, max(src_offset) AS last_offset,
       max(src_offset) - min(src_offset) + 1 - count(*) AS missing,
       count(*) FILTER (WHERE ts < latest) AS late,
       coalesce(max(date_sub('millisecond', ts, latest)) FILTER (WHERE ts < latest), 0) AS max_lag_ms
FROM placed JOIN delivered USING (src_topic, src_partition)
GROUP BY src_topic, src_partition
