, windows AS (
    SELECT epoch_ms(ts) // (15 * 1000) AS bucket, count(*) AS actions
    FROM actions WHERE action_type = '2' GROUP BY 1
)
, best AS (
    SELECT bucket, actions FROM windows ORDER BY actions DESC, bucket ASC LIMIT 1
), seeded AS (
    SELECT 'mom_most_tran' AS my_key, CAST(actions AS BIGINT) AS mom_most_tran,
           strftime(make_timestamp(bucket * 15 * 1000000), '%Y%m%d-%H%M%S') AS time_start,
           strftime(make_timestamp((bucket + 1) * 15 * 1000000), '%Y%m%d-%H%M%S') AS time_end
    FROM best
)
SELECT * FROM seeded
UNION ALL
SELECT 'mom_most_tran', CAST(0 AS BIGINT), '0', '0' WHERE NOT EXISTS (SELECT 1 FROM seeded)
