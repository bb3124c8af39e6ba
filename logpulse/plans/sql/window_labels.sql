, windows AS (
    SELECT epoch_ms(ts) // (15 * 1000) AS bucket, count(*) AS actions
    FROM actions WHERE action_type = '2' GROUP BY 1
)
SELECT to_timestamp(bucket * 15) AS window_start, CAST(actions AS BIGINT) AS actions,
       strftime(make_timestamp(bucket * 15 * 1000000), '%Y%m%d-%H%M%S') AS time_start,
       strftime(make_timestamp((bucket + 1) * 15 * 1000000), '%Y%m%d-%H%M%S') AS time_end
FROM windows
