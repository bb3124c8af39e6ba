, windows AS (
    SELECT epoch_ms(ts) // (15 * 1000) AS bucket, count(*) AS actions
    FROM actions WHERE action_type = '2' GROUP BY 1
)
SELECT to_timestamp(bucket * 15) AS window_start, to_timestamp((bucket + 1) * 15) AS window_end,
       CAST(actions AS BIGINT) AS actions
FROM windows
