, mw AS (
    SELECT epoch_ms(ts) // 15000 AS bucket, merchant_id, count(*) AS buys
    FROM actions WHERE action_type = '2' GROUP BY 1, 2
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY bucket ORDER BY buys DESC, merchant_id) AS rn FROM mw
)
SELECT to_timestamp(bucket * 15) AS window_start, to_timestamp(bucket * 15 + 15) AS window_end,
       merchant_id, CAST(buys AS BIGINT) AS buys
FROM ranked WHERE rn = 1
