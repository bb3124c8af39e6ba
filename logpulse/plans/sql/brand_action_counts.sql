SELECT brand_id,
       count(*) FILTER (WHERE action_type = '0') AS click,
       count(*) FILTER (WHERE action_type = '1') AS "add",
       count(*) FILTER (WHERE action_type = '2') AS buy,
       count(*) FILTER (WHERE action_type = '3') AS favor
FROM actions GROUP BY brand_id
