SELECT split_part(replace(replace(substr(line, 6), '|', ','), ':', ','), ',', 1) AS merchant_id, count(*) AS lines
FROM lines WHERE starts_with(line, '商家ID:') GROUP BY 1
