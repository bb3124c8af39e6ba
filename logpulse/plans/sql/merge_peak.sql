, windows AS (
    SELECT epoch_ms(ts) // (15 * 1000) AS bucket, count(*) AS actions
    FROM actions WHERE action_type = '2' GROUP BY 1
)
, best AS (
    SELECT bucket, actions FROM windows ORDER BY actions DESC, bucket ASC LIMIT 1
), stored AS (
    SELECT my_key, CAST(coalesce(mom_most_tran, 0) AS BIGINT) AS mom_most_tran, time_start, time_end
    FROM peak_state WHERE my_key = 'mom_most_tran'
    UNION ALL
    SELECT 'mom_most_tran', CAST(0 AS BIGINT), '0', '0'
    WHERE NOT EXISTS (SELECT 1 FROM peak_state WHERE my_key = 'mom_most_tran')
)
SELECT 'mom_most_tran' AS my_key, CAST(b.actions AS BIGINT) AS mom_most_tran,
       strftime(make_timestamp(b.bucket * 15 * 1000000), '%Y%m%d-%H%M%S') AS time_start,
       strftime(make_timestamp((b.bucket + 1) * 15 * 1000000), '%Y%m%d-%H%M%S') AS time_end
FROM best b, stored s WHERE b.actions > s.mom_most_tran
UNION ALL
SELECT s.* FROM stored s WHERE NOT EXISTS (SELECT 1 FROM best b WHERE b.actions > s.mom_most_tran)
