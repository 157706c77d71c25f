WITH amounts AS (
    SELECT currency, date_trunc('week', event_time)::DATE AS week_start, amount
    FROM {{timed payments}} WHERE isfinite(amount)
), both_weeks AS (
    SELECT currency, week_start, amount, 1 AS own FROM amounts
    UNION ALL
    SELECT currency, week_start + 7, amount, 0 FROM amounts
), shares AS (
    SELECT *, sum(own) OVER rising / sum(own) OVER week
        - sum(1 - own) OVER rising / sum(1 - own) OVER week AS difference
    FROM both_weeks
    WINDOW week AS (PARTITION BY currency, week_start),
           rising AS (PARTITION BY currency, week_start ORDER BY amount)
)
SELECT currency, week_start, sum(own)::BIGINT AS transaction_count,
    sum(1 - own)::BIGINT AS previous_count, max(abs(difference)) AS distance
FROM shares
GROUP BY currency, week_start
HAVING transaction_count > 0 AND previous_count > 0
