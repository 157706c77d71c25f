WITH used AS (SELECT * FROM {{timed payments}} WHERE user_id IS NOT NULL),
visits AS (
    SELECT *, min(event_time) FILTER (verdict) OVER (PARTITION BY user_id) AS onset
    FROM {{with_verdict used}}
)
SELECT merchant_id,
    count(DISTINCT user_id) FILTER (event_time >= onset - INTERVAL 14 DAY AND event_time < onset)
        AS exposed_victims,
    count(DISTINCT user_id) AS unique_users,
    exposed_victims / unique_users AS victim_share
FROM visits
WHERE merchant_id IS NOT NULL
GROUP BY merchant_id
HAVING exposed_victims > 0
