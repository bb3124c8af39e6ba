, adds AS (
    SELECT user_id, item_id, max(ts) AS added_at FROM actions WHERE action_type = '1' GROUP BY ALL
)
SELECT user_id, item_id, added_at,
       (SELECT min(a.merchant_id) FROM actions a
        WHERE a.action_type = '1' AND a.user_id = adds.user_id AND a.item_id = adds.item_id AND a.ts = added_at) AS merchant_id
FROM adds
WHERE NOT EXISTS (SELECT 1 FROM actions b WHERE b.action_type = '2' AND b.user_id = adds.user_id
                  AND b.item_id = adds.item_id AND b.ts >= added_at)
