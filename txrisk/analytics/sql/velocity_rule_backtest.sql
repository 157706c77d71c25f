WITH rated AS (
    SELECT transaction_id, count(*) OVER (
        PARTITION BY user_id ORDER BY epoch_us(event_time)
        RANGE BETWEEN 599999999 PRECEDING AND CURRENT ROW
    ) AS velocity
    FROM {{timed payments}} WHERE user_id IS NOT NULL
), judged AS {{with_verdict rated}}
SELECT threshold::INT AS threshold,
    count(velocity) AS alerts,
    count(*) FILTER (verdict) AS true_alerts,
    count(*) FILTER (NOT verdict) AS false_alerts,
    frauds - true_alerts AS missed_frauds,
    true_alerts / nullif(true_alerts + false_alerts, 0) AS alert_precision,
    true_alerts / nullif(frauds, 0) AS alert_recall
FROM (SELECT unnest(range(1, 21)) AS threshold, count(*) FILTER (verdict) AS frauds FROM judged)
LEFT JOIN judged ON velocity >= threshold
GROUP BY threshold, frauds
