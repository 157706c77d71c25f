WITH RECURSIVE peeled(user_id, merchant_id, is_stable) AS (
    SELECT user_id, merchant_id, false FROM payments
    WHERE user_id IS NOT NULL AND merchant_id IS NOT NULL
    GROUP BY user_id, merchant_id HAVING count(*) >= 2
    UNION ALL
    SELECT user_id, merchant_id, bool_and(stays) OVER () FROM (
        SELECT *, count(*) OVER (PARTITION BY user_id) >= 3
            AND count(*) OVER (PARTITION BY merchant_id) >= 3 AS stays
        FROM peeled WHERE NOT is_stable
    ) QUALIFY stays
)
SELECT 'user' AS node_type, user_id AS node_id, count(*) AS core_partners
FROM peeled WHERE is_stable GROUP BY user_id
UNION ALL
SELECT 'merchant', merchant_id, count(*) FROM peeled WHERE is_stable GROUP BY merchant_id
