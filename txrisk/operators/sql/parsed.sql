-- Adds the seven transaction fields of json_payload.
WITH picked AS (
    SELECT * EXCLUDE (entry_keys, entry_values), list_transform(
        ['transaction_id', 'user_id', 'amount', 'currency', 'merchant_id', 'timestamp', 'ip_address'],
        lambda name: entry_values[list_position(entry_keys, name)]) AS field
    FROM {{entries $source}}
)
SELECT * EXCLUDE (field),
    field[1] ->> '$' AS transaction_id,
    field[2] ->> '$' AS user_id,
    CASE WHEN json_type(field[3]) IN ('UBIGINT', 'BIGINT', 'DOUBLE')
              OR (field[3] ->> '$') IN ('NaN', 'Infinity', '-Infinity')
         THEN CAST(field[3] ->> '$' AS DOUBLE) END AS amount,
    field[4] ->> '$' AS currency,
    field[5] ->> '$' AS merchant_id,
    field[6] ->> '$' AS timestamp,
    field[7] ->> '$' AS ip_address
FROM picked
