, bought AS (
    SELECT DISTINCT brand_id, user_id FROM actions WHERE action_type = '2'
), pairs AS (
    SELECT a.brand_id, b.brand_id AS companion_id, count(*) AS common_buyers
    FROM bought a JOIN bought b USING (user_id) WHERE a.brand_id <> b.brand_id GROUP BY ALL
), sizes AS (
    SELECT brand_id, count(*) AS buyers FROM bought GROUP BY brand_id
), compared AS (
    SELECT p.*, common_buyers / (a.buyers + b.buyers - common_buyers) AS similarity
    FROM pairs p JOIN sizes a ON a.brand_id = p.brand_id JOIN sizes b ON b.brand_id = p.companion_id
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY brand_id ORDER BY similarity DESC, companion_id) AS rank FROM compared
)
SELECT brand_id, CAST(rank AS INT) AS rank, companion_id, common_buyers, similarity FROM ranked WHERE rank <= 10
