, stored AS (
    SELECT my_key, CAST(coalesce(mom_most_tran, 0) AS BIGINT) AS mom_most_tran, time_start, time_end
    FROM peak_state WHERE my_key = 'mom_most_tran'
)
SELECT * FROM stored
UNION ALL
SELECT 'mom_most_tran', CAST(0 AS BIGINT), '0', '0' WHERE NOT EXISTS (SELECT 1 FROM stored)
