SELECT outcome, count(*) AS lines FROM outcomes GROUP BY outcome
