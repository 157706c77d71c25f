WITH requested AS (
    SELECT coalesce(list(DISTINCT user_id), []) AS ids FROM erasure_requests WHERE user_id <> ''
)
SELECT json_payload FROM {{parsed bronze_payloads}}
WHERE NOT coalesce(list_has_any(
    (SELECT ids FROM requested), list_append(regexp_split_to_array(json_payload, '["'']'), user_id)
), false)
