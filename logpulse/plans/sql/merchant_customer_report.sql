, clicks AS (
    SELECT merchant_id, user_id, min(ts) AS first_click FROM actions WHERE action_type = '0' GROUP BY ALL
), buys AS (
    SELECT merchant_id, user_id, ts FROM actions WHERE action_type = '2'
), returning_users AS (
    SELECT merchant_id, user_id FROM buys GROUP BY ALL HAVING count(DISTINCT CAST(ts AS DATE)) > 1
), marks AS (
    SELECT DISTINCT merchant_id, user_id, 'any' AS mark FROM actions
    UNION ALL SELECT merchant_id, user_id, 'click' FROM clicks
    UNION ALL SELECT DISTINCT merchant_id, user_id, 'buy' FROM buys
    UNION ALL SELECT DISTINCT merchant_id, user_id, 'converted'
              FROM buys JOIN clicks USING (merchant_id, user_id) WHERE ts >= first_click
    UNION ALL SELECT merchant_id, user_id, 'repeat' FROM returning_users
)
SELECT merchant_id,
       count(*) FILTER (WHERE mark = 'click') AS clickers,
       count(*) FILTER (WHERE mark = 'buy') AS buyers,
       count(*) FILTER (WHERE mark = 'converted') AS converted,
       count(*) FILTER (WHERE mark = 'repeat') AS repeat_buyers
FROM marks GROUP BY merchant_id
