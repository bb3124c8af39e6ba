, slides AS (
    SELECT epoch_ms(ts) // 5000 - unnest([0, 1, 2]) AS k
    FROM actions WHERE action_type = '2'
), windows AS (
    SELECT k, count(*) AS actions FROM slides GROUP BY k
), best AS (
    SELECT k, actions FROM windows ORDER BY actions DESC, k ASC LIMIT 1
), seeded AS (
    SELECT 'mom_most_tran' AS my_key, CAST(actions AS BIGINT) AS mom_most_tran,
           strftime(make_timestamp(k * 5 * 1000000), '%Y%m%d-%H%M%S') AS time_start,
           strftime(make_timestamp((k * 5 + 15) * 1000000), '%Y%m%d-%H%M%S') AS time_end
    FROM best
)
SELECT * FROM seeded
UNION ALL
SELECT 'mom_most_tran', CAST(0 AS BIGINT), '0', '0' WHERE NOT EXISTS (SELECT 1 FROM seeded)
