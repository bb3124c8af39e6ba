SELECT action_type,
       CASE action_type WHEN '0' THEN 'click' WHEN '1' THEN 'add' WHEN '2' THEN 'buy' ELSE 'favor' END AS action_name,
       count(*) AS actions
FROM actions GROUP BY action_type
