, windows AS (
    SELECT epoch_ms(ts) // (15 * 1000) AS bucket, count(*) AS actions
    FROM actions WHERE action_type = '2' GROUP BY 1
)
, best AS (
    SELECT bucket, actions FROM windows ORDER BY actions DESC, bucket ASC LIMIT 1
), peak_rows AS (
    SELECT * FROM peak_state WHERE my_key = 'mom_most_tran'
    UNION ALL
    SELECT 'mom_most_tran', CAST(0 AS BIGINT), '0', '0'
    WHERE NOT EXISTS (SELECT 1 FROM peak_state WHERE my_key = 'mom_most_tran')
)
SELECT p.my_key,
       CASE WHEN b.actions > coalesce(p.mom_most_tran, 0) THEN CAST(b.actions AS BIGINT) ELSE p.mom_most_tran END AS mom_most_tran,
       CASE WHEN b.actions > coalesce(p.mom_most_tran, 0)
            THEN strftime(make_timestamp(b.bucket * 15 * 1000000), '%Y%m%d-%H%M%S') ELSE p.time_start END AS time_start,
       CASE WHEN b.actions > coalesce(p.mom_most_tran, 0)
            THEN strftime(make_timestamp((b.bucket + 1) * 15 * 1000000), '%Y%m%d-%H%M%S') ELSE p.time_end END AS time_end
FROM peak_rows p LEFT JOIN best b ON TRUE
UNION ALL
SELECT my_key, mom_most_tran, time_start, time_end FROM peak_state
WHERE my_key IS DISTINCT FROM 'mom_most_tran'
