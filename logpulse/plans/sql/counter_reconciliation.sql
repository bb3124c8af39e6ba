SELECT (SELECT count(*) FROM outcomes WHERE outcome = 'valid') AS valid_lines,
       (SELECT count(*) FROM actions) AS merchant_total,
       (SELECT count(*) FROM actions) AS brand_total
