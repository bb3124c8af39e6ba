SELECT to_timestamp(epoch_ms(ts) // 15000 * 15) AS window_start,
       to_timestamp(epoch_ms(ts) // 15000 * 15 + 15) AS window_end,
       merchant_id, count(*) AS buys
FROM actions WHERE action_type = '2' GROUP BY 1, 2, 3
