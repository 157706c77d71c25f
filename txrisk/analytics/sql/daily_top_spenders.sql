WITH spenders AS (
    SELECT event_time::DATE AS event_date, currency, user_id,
        count(*) AS transaction_count, round(sum(amount), 2) AS volume
    FROM {{timed payments}} WHERE user_id IS NOT NULL AND isfinite(amount) GROUP BY ALL
)
SELECT event_date, currency,
    (row_number() OVER (PARTITION BY event_date, currency ORDER BY volume DESC, user_id))::INT
        AS spend_rank,
    user_id, transaction_count, volume
FROM spenders
QUALIFY spend_rank <= 5
