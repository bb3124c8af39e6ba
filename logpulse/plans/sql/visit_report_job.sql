, steps AS (
    SELECT user_id, ts, action_type,
           coalesce(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > INTERVAL 30 MINUTE, true) AS starts
    FROM actions
), numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY user_id ORDER BY ts, starts DESC ROWS UNBOUNDED PRECEDING) AS visit FROM steps
), visits AS (
    SELECT user_id, CAST(min(ts) AS DATE) AS day, count(*) AS n, bool_or(action_type = '2') AS buying,
           epoch_us(max(ts)) - epoch_us(min(ts)) AS micros
    FROM numbered GROUP BY user_id, visit
)
SELECT day, count(*) AS visits, count(DISTINCT user_id) AS users, count(*) FILTER (WHERE n = 1) AS single,
       count(*) FILTER (WHERE buying) AS buying, CAST(sum(micros) AS BIGINT) / 1e6 / count(*) AS mean_seconds
FROM visits GROUP BY day
