, windows AS (
    SELECT epoch_ms(ts) // (15 * 1000) AS bucket, count(*) AS actions
    FROM actions WHERE action_type = '2' GROUP BY 1
)
, days AS (
    SELECT CAST(make_timestamp(bucket * 15 * 1000000) AS DATE) AS day, bucket, actions,
           row_number() OVER (PARTITION BY CAST(make_timestamp(bucket * 15 * 1000000) AS DATE)
                              ORDER BY actions DESC, bucket) AS rn
    FROM windows
), day_best AS (
    SELECT day, CAST(actions AS BIGINT) AS n,
           strftime(make_timestamp(bucket * 15 * 1000000), '%Y%m%d-%H%M%S') AS time_start,
           strftime(make_timestamp((bucket + 1) * 15 * 1000000), '%Y%m%d-%H%M%S') AS time_end
    FROM days WHERE rn = 1
), stored AS (
    SELECT CAST(NULL AS DATE) AS day, CAST(coalesce(mom_most_tran, 0) AS BIGINT) AS n, time_start, time_end
    FROM peak_state WHERE my_key = 'mom_most_tran'
    UNION ALL
    SELECT NULL, 0, '0', '0' WHERE NOT EXISTS (SELECT 1 FROM peak_state WHERE my_key = 'mom_most_tran')
), entries AS (
    SELECT * FROM stored UNION ALL SELECT * FROM day_best
), ranked AS (
    SELECT e.day, r.n, r.time_start, r.time_end,
           row_number() OVER (PARTITION BY e.day ORDER BY r.n DESC, r.day ASC NULLS FIRST) AS rn
    FROM entries e JOIN entries r ON r.day IS NULL OR (e.day IS NOT NULL AND r.day <= e.day)
    WHERE e.day IS NOT NULL
)
SELECT day, n AS mom_most_tran, time_start, time_end FROM ranked WHERE rn = 1
