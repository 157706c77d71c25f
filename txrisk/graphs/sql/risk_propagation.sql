WITH RECURSIVE used AS (
    SELECT *, coalesce(bool_or(verdict) OVER (PARTITION BY user_id), false)::DOUBLE AS user_prior
    FROM {{with_verdict payments}} WHERE user_id IS NOT NULL AND merchant_id IS NOT NULL
), payments_by_node AS (
    SELECT 'user' AS node_type, user_id AS node_id, merchant_id AS neighbour, user_prior AS prior
    FROM used
    UNION ALL
    SELECT 'merchant', merchant_id, user_id, 0 FROM used
), spread(iteration, node_type, node_id, risk) AS (
    SELECT DISTINCT 0, node_type, node_id, prior FROM payments_by_node
    UNION ALL
    SELECT iteration + 1, p.node_type, p.node_id, 0.15 * prior + 0.85 * avg(risk)
    FROM payments_by_node p JOIN spread s ON s.node_id = p.neighbour AND s.node_type <> p.node_type
    WHERE iteration < 10
    GROUP BY iteration, p.node_type, p.node_id, prior
)
SELECT node_type, node_id, risk FROM spread WHERE iteration = 10
