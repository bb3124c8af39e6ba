, fresh AS (
    SELECT brand_id,
           count(*) FILTER (WHERE action_type = '0') AS click,
           count(*) FILTER (WHERE action_type = '1') AS "add",
           count(*) FILTER (WHERE action_type = '2') AS buy,
           count(*) FILTER (WHERE action_type = '3') AS favor
    FROM actions GROUP BY brand_id
)
SELECT coalesce(s.brand_id, f.brand_id) AS brand_id,
       CASE WHEN s.brand_id IS NULL THEN f.click ELSE s.click + coalesce(f.click, 0) END AS click,
       CASE WHEN s.brand_id IS NULL THEN f."add" ELSE s."add" + coalesce(f."add", 0) END AS "add",
       CASE WHEN s.brand_id IS NULL THEN f.buy ELSE s.buy + coalesce(f.buy, 0) END AS buy,
       CASE WHEN s.brand_id IS NULL THEN f.favor ELSE s.favor + coalesce(f.favor, 0) END AS favor
FROM brand_counts s FULL OUTER JOIN fresh f ON s.brand_id = f.brand_id
