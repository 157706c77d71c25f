WITH readable AS (
    SELECT * FROM {{entries bronze_payloads}} WHERE entry_keys IS NOT NULL
), kinds AS (
    SELECT field_name, json_type(entry_values[list_position(entry_keys, field_name)]) AS kind
    FROM (SELECT *, unnest(list_distinct(entry_keys)) AS field_name FROM readable)
)
SELECT field_name,
    CASE WHEN kind = 'VARCHAR' THEN 'string'
         WHEN kind IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN 'number'
         ELSE coalesce(lower(kind), 'null') END AS value_kind,
    count(*) AS payloads,
    count(*) / (SELECT count(*) FROM readable) AS share,
    field_name IN ('transaction_id', 'user_id', 'amount', 'currency', 'merchant_id', 'timestamp',
                   'ip_address') AS in_schema
FROM kinds
GROUP BY field_name, value_kind
