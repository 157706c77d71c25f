-- Adds a readable payload's top-level keys and values, last first; null lists for other payloads.
WITH requoted AS (
    SELECT *, CASE WHEN json_payload LIKE '{''%' THEN replace(json_payload, '''', '"')
                   ELSE json_payload END AS document
    FROM $source
), trimmed AS (
    SELECT * REPLACE (try(json(regexp_extract(document, '(?s)^\s*\{.*\}'))) AS document)
    FROM requoted
)
SELECT * EXCLUDE (document),
    list_reverse(json_keys(document)) AS entry_keys,
    list_reverse(json_extract(document, '$.*')) AS entry_values
FROM trimmed
