SELECT merchant_id, strftime(CAST(ts AS DATE), '%Y-%m-%d') AS period, count(DISTINCT user_id) AS visitors
FROM actions GROUP BY ALL
UNION ALL
SELECT merchant_id, 'all', count(DISTINCT user_id) FROM actions GROUP BY ALL
