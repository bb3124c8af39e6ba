, slides AS (
    SELECT epoch_ms(ts) // 5000 - unnest([0, 1, 2]) AS k
    FROM actions WHERE action_type = '2'
)
SELECT to_timestamp(k * 5) AS window_start, to_timestamp(k * 5 + 15) AS window_end,
       CAST(count(*) AS BIGINT) AS actions
FROM slides GROUP BY k
