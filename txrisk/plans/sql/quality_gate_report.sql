WITH checked AS (
    SELECT 'payments' AS table_name, * FROM {{judged payments}}
    UNION ALL
    SELECT 'gateway_events', * FROM {{judged gateway_events}}
)
SELECT table_name,
    count(broken_rules) AS total_records,
    count(*) FILTER (bad_amount = 1) AS failed_amounts,
    count(*) FILTER (bad_currency = 1) AS failed_currencies,
    count(*) FILTER (bad_id = 1) AS failed_ids,
    count(*) FILTER (broken_rules > 0) = 0 AS passed
FROM (VALUES ('payments'), ('gateway_events')) names(table_name) LEFT JOIN checked USING (table_name)
GROUP BY table_name
