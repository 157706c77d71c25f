WITH footprints AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS size
    FROM (SELECT DISTINCT user_id, merchant_id FROM payments)
    WHERE user_id IS NOT NULL AND merchant_id IS NOT NULL
    QUALIFY size >= 5
)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS shared_merchants,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM footprints a JOIN footprints b ON a.merchant_id = b.merchant_id AND a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.size, b.size
HAVING similarity >= 0.5
