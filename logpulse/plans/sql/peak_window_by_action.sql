, windows AS (
    SELECT action_type, epoch_ms(ts) // 15000 AS bucket, count(*) AS actions
    FROM actions GROUP BY 1, 2
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY action_type ORDER BY actions DESC, bucket) AS rn
    FROM windows
)
SELECT action_type, CAST(actions AS BIGINT) AS peak,
       strftime(make_timestamp(bucket * 15 * 1000000), '%Y%m%d-%H%M%S') AS time_start,
       strftime(make_timestamp((bucket + 1) * 15 * 1000000), '%Y%m%d-%H%M%S') AS time_end
FROM ranked WHERE rn = 1
