WITH batch AS (SELECT * FROM {{cleansed bronze_payloads}} WHERE transaction_id IS NOT NULL),
merged AS (
    SELECT * FROM batch
    UNION ALL BY NAME
    SELECT * FROM payments ANTI JOIN batch USING (transaction_id)
), pairs AS (
    SELECT coalesce(due.currency, kept.currency) AS currency,
        due.total_transactions AS due_count, kept.total_transactions AS kept_count,
        due.unique_merchants_visited = kept.unique_merchants_visited AS same_merchants,
        due.total_volume_spent AS a, kept.total_volume_spent AS b
    FROM {{risk_report merged}} due FULL JOIN {{risk_report payments}} kept
        ON due.user_id IS NOT DISTINCT FROM kept.user_id AND due.currency = kept.currency
)
SELECT currency,
    coalesce(sum(due_count), 0)::BIGINT AS table_transactions,
    coalesce(sum(kept_count), 0)::BIGINT AS reported_transactions,
    count(*) FILTER (kept_count IS NULL) AS missing_groups,
    count(*) FILTER (due_count IS NULL) AS surplus_groups,
    count(*) FILTER (due_count + kept_count IS NOT NULL AND NOT (
        due_count = kept_count AND same_merchants
        AND (a = b OR (isfinite(a) AND abs(a - b) <= 0.015 + 1e-12 * abs(a)))
    )) AS wrong_groups,
    missing_groups + surplus_groups + wrong_groups = 0 AS is_current
FROM pairs
GROUP BY currency
